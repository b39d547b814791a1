WITH roster AS (
    SELECT patient_id AS roster_id, age, gender, weight_kg, height_m,
           regexp_replace(regexp_replace(patient_id, '^P', ''), '^0+', '') AS rest
    FROM patient_roster
), numbered AS (
    SELECT *, CASE WHEN regexp_full_match(rest, '[0-9]+') THEN TRY_CAST(rest AS BIGINT) END AS patient_number
    FROM roster
)
SELECT r.roster_id AS patient_id, r.patient_number, v."timestamp" AS reading_time, v.heart_rate,
       r.age, r.gender, r.weight_kg, r.height_m
FROM vital_readings v
JOIN numbered r ON v.patient_id = r.patient_number
