-- uses: regional_cases
SELECT model, gsp_id, target::DATE AS target_date, count(*) AS n, avg(abs(error)) AS mae,
       avg(error) AS mbe
FROM regional_cases GROUP BY ALL
