-- uses: regional_cases
SELECT model, gsp_id, horizon_mins, count(*) AS n, avg(abs(error)) AS mae, avg(error) AS mbe,
       avg(100 * abs(error) / capacity_mwp) FILTER (capacity_mwp > 0) AS nmae_pct
FROM regional_cases GROUP BY ALL
