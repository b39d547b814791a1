WITH m AS (SELECT DISTINCT * FROM vital_readings), long AS (
    SELECT 'heart_rate' AS feature, CAST(heart_rate AS DOUBLE) AS x, respiratory_rate AS y FROM m
    UNION ALL SELECT 'age', CAST(age AS DOUBLE), respiratory_rate FROM m
    UNION ALL SELECT 'derived_bmi', CAST(derived_bmi AS DOUBLE), respiratory_rate FROM m
    UNION ALL SELECT 'oxygen_saturation', CAST(oxygen_saturation AS DOUBLE), respiratory_rate FROM m
)
SELECT feature, x, y, count(*) AS points
FROM long
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY feature, x, y
