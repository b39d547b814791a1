SELECT heart_rate, body_temperature, oxygen_saturation, systolic_blood_pressure, diastolic_blood_pressure,
       age, weight_kg, height_m, derived_hrv, derived_pulse_pressure, derived_bmi, derived_map,
       CAST(CASE WHEN gender = 'Male' THEN 1 ELSE 0 END AS INTEGER) AS gender_male,
       respiratory_rate
FROM (SELECT DISTINCT * FROM vital_readings)
