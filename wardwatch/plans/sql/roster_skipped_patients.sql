WITH numbered AS (
    SELECT patient_id,
           CASE WHEN regexp_full_match(regexp_replace(regexp_replace(patient_id, '^P', ''), '^0+', ''), '[0-9]+')
                THEN TRY_CAST(regexp_replace(regexp_replace(patient_id, '^P', ''), '^0+', '') AS BIGINT) END
               AS patient_number
    FROM patient_roster
)
SELECT patient_id, 'unparseable' AS reason FROM numbered WHERE patient_number IS NULL
UNION ALL
SELECT patient_id, 'no_readings' AS reason FROM numbered n
WHERE patient_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vital_readings v WHERE v.patient_id = n.patient_number)
