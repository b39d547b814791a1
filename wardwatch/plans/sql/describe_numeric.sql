SELECT 'patient_id' AS "column", count(CAST("patient_id" AS DOUBLE)) AS "count", avg(CAST("patient_id" AS DOUBLE)) AS mean, stddev_samp(CAST("patient_id" AS DOUBLE)) AS std,
       min(CAST("patient_id" AS DOUBLE)) AS "min", quantile_cont(CAST("patient_id" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("patient_id" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("patient_id" AS DOUBLE), 0.75) AS p75, max(CAST("patient_id" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'heart_rate' AS "column", count(CAST("heart_rate" AS DOUBLE)) AS "count", avg(CAST("heart_rate" AS DOUBLE)) AS mean, stddev_samp(CAST("heart_rate" AS DOUBLE)) AS std,
       min(CAST("heart_rate" AS DOUBLE)) AS "min", quantile_cont(CAST("heart_rate" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("heart_rate" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("heart_rate" AS DOUBLE), 0.75) AS p75, max(CAST("heart_rate" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'respiratory_rate' AS "column", count(CAST("respiratory_rate" AS DOUBLE)) AS "count", avg(CAST("respiratory_rate" AS DOUBLE)) AS mean, stddev_samp(CAST("respiratory_rate" AS DOUBLE)) AS std,
       min(CAST("respiratory_rate" AS DOUBLE)) AS "min", quantile_cont(CAST("respiratory_rate" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("respiratory_rate" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("respiratory_rate" AS DOUBLE), 0.75) AS p75, max(CAST("respiratory_rate" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'body_temperature' AS "column", count(CAST("body_temperature" AS DOUBLE)) AS "count", avg(CAST("body_temperature" AS DOUBLE)) AS mean, stddev_samp(CAST("body_temperature" AS DOUBLE)) AS std,
       min(CAST("body_temperature" AS DOUBLE)) AS "min", quantile_cont(CAST("body_temperature" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("body_temperature" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("body_temperature" AS DOUBLE), 0.75) AS p75, max(CAST("body_temperature" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'oxygen_saturation' AS "column", count(CAST("oxygen_saturation" AS DOUBLE)) AS "count", avg(CAST("oxygen_saturation" AS DOUBLE)) AS mean, stddev_samp(CAST("oxygen_saturation" AS DOUBLE)) AS std,
       min(CAST("oxygen_saturation" AS DOUBLE)) AS "min", quantile_cont(CAST("oxygen_saturation" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("oxygen_saturation" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("oxygen_saturation" AS DOUBLE), 0.75) AS p75, max(CAST("oxygen_saturation" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'systolic_blood_pressure' AS "column", count(CAST("systolic_blood_pressure" AS DOUBLE)) AS "count", avg(CAST("systolic_blood_pressure" AS DOUBLE)) AS mean, stddev_samp(CAST("systolic_blood_pressure" AS DOUBLE)) AS std,
       min(CAST("systolic_blood_pressure" AS DOUBLE)) AS "min", quantile_cont(CAST("systolic_blood_pressure" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("systolic_blood_pressure" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("systolic_blood_pressure" AS DOUBLE), 0.75) AS p75, max(CAST("systolic_blood_pressure" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'diastolic_blood_pressure' AS "column", count(CAST("diastolic_blood_pressure" AS DOUBLE)) AS "count", avg(CAST("diastolic_blood_pressure" AS DOUBLE)) AS mean, stddev_samp(CAST("diastolic_blood_pressure" AS DOUBLE)) AS std,
       min(CAST("diastolic_blood_pressure" AS DOUBLE)) AS "min", quantile_cont(CAST("diastolic_blood_pressure" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("diastolic_blood_pressure" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("diastolic_blood_pressure" AS DOUBLE), 0.75) AS p75, max(CAST("diastolic_blood_pressure" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'age' AS "column", count(CAST("age" AS DOUBLE)) AS "count", avg(CAST("age" AS DOUBLE)) AS mean, stddev_samp(CAST("age" AS DOUBLE)) AS std,
       min(CAST("age" AS DOUBLE)) AS "min", quantile_cont(CAST("age" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("age" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("age" AS DOUBLE), 0.75) AS p75, max(CAST("age" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'weight_kg' AS "column", count(CAST("weight_kg" AS DOUBLE)) AS "count", avg(CAST("weight_kg" AS DOUBLE)) AS mean, stddev_samp(CAST("weight_kg" AS DOUBLE)) AS std,
       min(CAST("weight_kg" AS DOUBLE)) AS "min", quantile_cont(CAST("weight_kg" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("weight_kg" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("weight_kg" AS DOUBLE), 0.75) AS p75, max(CAST("weight_kg" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'height_m' AS "column", count(CAST("height_m" AS DOUBLE)) AS "count", avg(CAST("height_m" AS DOUBLE)) AS mean, stddev_samp(CAST("height_m" AS DOUBLE)) AS std,
       min(CAST("height_m" AS DOUBLE)) AS "min", quantile_cont(CAST("height_m" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("height_m" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("height_m" AS DOUBLE), 0.75) AS p75, max(CAST("height_m" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'derived_hrv' AS "column", count(CAST("derived_hrv" AS DOUBLE)) AS "count", avg(CAST("derived_hrv" AS DOUBLE)) AS mean, stddev_samp(CAST("derived_hrv" AS DOUBLE)) AS std,
       min(CAST("derived_hrv" AS DOUBLE)) AS "min", quantile_cont(CAST("derived_hrv" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("derived_hrv" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("derived_hrv" AS DOUBLE), 0.75) AS p75, max(CAST("derived_hrv" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'derived_pulse_pressure' AS "column", count(CAST("derived_pulse_pressure" AS DOUBLE)) AS "count", avg(CAST("derived_pulse_pressure" AS DOUBLE)) AS mean, stddev_samp(CAST("derived_pulse_pressure" AS DOUBLE)) AS std,
       min(CAST("derived_pulse_pressure" AS DOUBLE)) AS "min", quantile_cont(CAST("derived_pulse_pressure" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("derived_pulse_pressure" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("derived_pulse_pressure" AS DOUBLE), 0.75) AS p75, max(CAST("derived_pulse_pressure" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'derived_bmi' AS "column", count(CAST("derived_bmi" AS DOUBLE)) AS "count", avg(CAST("derived_bmi" AS DOUBLE)) AS mean, stddev_samp(CAST("derived_bmi" AS DOUBLE)) AS std,
       min(CAST("derived_bmi" AS DOUBLE)) AS "min", quantile_cont(CAST("derived_bmi" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("derived_bmi" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("derived_bmi" AS DOUBLE), 0.75) AS p75, max(CAST("derived_bmi" AS DOUBLE)) AS "max"
FROM vital_readings
UNION ALL
SELECT 'derived_map' AS "column", count(CAST("derived_map" AS DOUBLE)) AS "count", avg(CAST("derived_map" AS DOUBLE)) AS mean, stddev_samp(CAST("derived_map" AS DOUBLE)) AS std,
       min(CAST("derived_map" AS DOUBLE)) AS "min", quantile_cont(CAST("derived_map" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("derived_map" AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST("derived_map" AS DOUBLE), 0.75) AS p75, max(CAST("derived_map" AS DOUBLE)) AS "max"
FROM vital_readings
