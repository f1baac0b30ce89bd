-- Stored daily form rows within 90 days before 2024-03-31.
SELECT * FROM stored_form_daily WHERE date > DATE '2024-01-01'
