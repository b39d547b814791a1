SELECT respiratory_rate AS source_rate, heart_rate,
       CAST(coalesce(trunc(respiratory_rate), trunc(heart_rate / 4.5)) AS INTEGER) AS respiratory_rate
FROM vital_readings
