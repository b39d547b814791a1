WITH d AS (SELECT DISTINCT * FROM vital_readings), c AS (
    SELECT systolic_blood_pressure AS systolic, diastolic_blood_pressure AS diastolic, weight_kg, height_m,
           derived_pulse_pressure AS pp, systolic_blood_pressure - diastolic_blood_pressure AS pp_check,
           derived_bmi AS bmi,
           CASE WHEN height_m * height_m = 0 THEN NULL ELSE weight_kg / (height_m * height_m) END AS bmi_check,
           derived_map AS "map", (systolic_blood_pressure + 2.0 * diastolic_blood_pressure) / 3.0 AS map_check
    FROM d
)
SELECT systolic, diastolic, weight_kg, height_m, pp, pp_check, abs(pp - pp_check) AS pp_diff,
       bmi, bmi_check, abs(bmi - bmi_check) AS bmi_diff, "map", map_check, abs("map" - map_check) AS map_diff
FROM c
