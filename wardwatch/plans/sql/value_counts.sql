WITH counts AS (
    SELECT risk_category AS category, count(*) AS "count"
    FROM vital_readings
    WHERE risk_category IS NOT NULL
    GROUP BY risk_category
)
SELECT category, "count",
       "count" / sum("count") OVER () AS share,
       CAST(row_number() OVER (ORDER BY "count" DESC, category ASC) AS INTEGER) AS "rank"
FROM counts
