SELECT DISTINCT *
FROM vital_readings
