SELECT 'patient_id' AS "column", count(*) FILTER (WHERE "patient_id" IS NULL) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'heart_rate' AS "column", count(*) FILTER (WHERE ("heart_rate" IS NULL OR isnan("heart_rate"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'respiratory_rate' AS "column", count(*) FILTER (WHERE ("respiratory_rate" IS NULL OR isnan("respiratory_rate"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'timestamp' AS "column", count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'body_temperature' AS "column", count(*) FILTER (WHERE ("body_temperature" IS NULL OR isnan("body_temperature"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'oxygen_saturation' AS "column", count(*) FILTER (WHERE ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'systolic_blood_pressure' AS "column", count(*) FILTER (WHERE ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'diastolic_blood_pressure' AS "column", count(*) FILTER (WHERE ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'age' AS "column", count(*) FILTER (WHERE "age" IS NULL) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'gender' AS "column", count(*) FILTER (WHERE "gender" IS NULL) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'weight_kg' AS "column", count(*) FILTER (WHERE ("weight_kg" IS NULL OR isnan("weight_kg"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'height_m' AS "column", count(*) FILTER (WHERE ("height_m" IS NULL OR isnan("height_m"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'derived_hrv' AS "column", count(*) FILTER (WHERE ("derived_hrv" IS NULL OR isnan("derived_hrv"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'derived_pulse_pressure' AS "column", count(*) FILTER (WHERE ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'derived_bmi' AS "column", count(*) FILTER (WHERE ("derived_bmi" IS NULL OR isnan("derived_bmi"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'derived_map' AS "column", count(*) FILTER (WHERE ("derived_map" IS NULL OR isnan("derived_map"))) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
UNION ALL
SELECT 'risk_category' AS "column", count(*) FILTER (WHERE "risk_category" IS NULL) AS nulls,
       (SELECT count(*) FROM vital_readings WHERE "patient_id" IS NULL OR ("heart_rate" IS NULL OR isnan("heart_rate")) OR ("respiratory_rate" IS NULL OR isnan("respiratory_rate")) OR "timestamp" IS NULL OR ("body_temperature" IS NULL OR isnan("body_temperature")) OR ("oxygen_saturation" IS NULL OR isnan("oxygen_saturation")) OR ("systolic_blood_pressure" IS NULL OR isnan("systolic_blood_pressure")) OR ("diastolic_blood_pressure" IS NULL OR isnan("diastolic_blood_pressure")) OR "age" IS NULL OR "gender" IS NULL OR ("weight_kg" IS NULL OR isnan("weight_kg")) OR ("height_m" IS NULL OR isnan("height_m")) OR ("derived_hrv" IS NULL OR isnan("derived_hrv")) OR ("derived_pulse_pressure" IS NULL OR isnan("derived_pulse_pressure")) OR ("derived_bmi" IS NULL OR isnan("derived_bmi")) OR ("derived_map" IS NULL OR isnan("derived_map")) OR "risk_category" IS NULL) AS rows_with_any
FROM vital_readings
