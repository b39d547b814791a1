SELECT CAST(1 AS INTEGER) AS position, 'patient_id' AS "column", 'bigint' AS spark_type, count("patient_id") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'heart_rate' AS "column", 'double' AS spark_type, count("heart_rate") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'respiratory_rate' AS "column", 'double' AS spark_type, count("respiratory_rate") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'timestamp' AS "column", 'string' AS spark_type, count("timestamp") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'body_temperature' AS "column", 'double' AS spark_type, count("body_temperature") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'oxygen_saturation' AS "column", 'double' AS spark_type, count("oxygen_saturation") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'systolic_blood_pressure' AS "column", 'double' AS spark_type, count("systolic_blood_pressure") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'diastolic_blood_pressure' AS "column", 'double' AS spark_type, count("diastolic_blood_pressure") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'age' AS "column", 'int' AS spark_type, count("age") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'gender' AS "column", 'string' AS spark_type, count("gender") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'weight_kg' AS "column", 'double' AS spark_type, count("weight_kg") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'height_m' AS "column", 'double' AS spark_type, count("height_m") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'derived_hrv' AS "column", 'double' AS spark_type, count("derived_hrv") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'derived_pulse_pressure' AS "column", 'double' AS spark_type, count("derived_pulse_pressure") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'derived_bmi' AS "column", 'double' AS spark_type, count("derived_bmi") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'derived_map' AS "column", 'double' AS spark_type, count("derived_map") AS non_null, count(*) AS "rows" FROM vital_readings
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'risk_category' AS "column", 'string' AS spark_type, count("risk_category") AS non_null, count(*) AS "rows" FROM vital_readings
