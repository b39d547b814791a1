SELECT DISTINCT risk_category AS category
FROM vital_readings
