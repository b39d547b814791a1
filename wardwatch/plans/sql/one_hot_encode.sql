SELECT gender, CAST(CASE WHEN gender = 'Male' THEN 1 ELSE 0 END AS INTEGER) AS gender_male
FROM (SELECT DISTINCT * FROM vital_readings)
