-- Stored process rows of one definition.
SELECT * FROM stored_process_daily WHERE processid = 36401
