WITH m AS (
    SELECT CAST(CASE WHEN gender = 'Male' THEN 1 ELSE 0 END AS INTEGER) AS gender_male, respiratory_rate AS v
    FROM (SELECT DISTINCT * FROM vital_readings)
    WHERE respiratory_rate IS NOT NULL
), q AS (
    SELECT gender_male, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM m GROUP BY gender_male
), w AS (
    SELECT q.gender_male,
           min(CASE WHEN m.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN m.v END) AS whisker_low,
           max(CASE WHEN m.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN m.v END) AS whisker_high
    FROM m JOIN q USING (gender_male) GROUP BY q.gender_male
)
SELECT q.gender_male, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM m WHERE m.gender_male = q.gender_male
          AND (m.v < w.whisker_low OR m.v > w.whisker_high)) AS outliers
FROM q JOIN w USING (gender_male)
