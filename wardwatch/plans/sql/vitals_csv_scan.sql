SELECT patient_id, "timestamp", heart_rate, respiratory_rate,
       body_temperature AS temperature, oxygen_saturation,
       systolic_blood_pressure AS blood_pressure_systolic,
       diastolic_blood_pressure AS blood_pressure_diastolic,
       age, gender, weight_kg, height_m,
       derived_hrv AS hrv, derived_pulse_pressure AS pulse_pressure,
       derived_bmi AS bmi, derived_map AS "map", risk_category
FROM vital_readings
