SELECT heart_rate,
       CASE WHEN heart_rate IS NULL THEN NULL
            WHEN heart_rate < 60 THEN 'resting'
            WHEN heart_rate < 100 THEN 'light'
            WHEN heart_rate < 140 THEN 'moderate'
            ELSE 'vigorous' END AS activity_level
FROM vital_readings
