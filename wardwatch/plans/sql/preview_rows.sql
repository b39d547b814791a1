SELECT *
FROM vital_readings
ORDER BY patient_id ASC NULLS FIRST, heart_rate ASC NULLS FIRST, respiratory_rate ASC NULLS FIRST,
         "timestamp" ASC NULLS FIRST, body_temperature ASC NULLS FIRST, oxygen_saturation ASC NULLS FIRST,
         systolic_blood_pressure ASC NULLS FIRST, diastolic_blood_pressure ASC NULLS FIRST, age ASC NULLS FIRST,
         gender ASC NULLS FIRST, weight_kg ASC NULLS FIRST, height_m ASC NULLS FIRST, derived_hrv ASC NULLS FIRST,
         derived_pulse_pressure ASC NULLS FIRST, derived_bmi ASC NULLS FIRST, derived_map ASC NULLS FIRST,
         risk_category ASC NULLS FIRST
LIMIT 5
