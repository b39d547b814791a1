SELECT count(DISTINCT patient_id) AS patients, count(*) AS "rows"
FROM vital_readings
