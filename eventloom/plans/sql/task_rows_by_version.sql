-- Stored task rows of one definition version.
SELECT * FROM stored_task_daily WHERE processversionid = 36500
