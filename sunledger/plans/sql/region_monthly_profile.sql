-- uses: regional
SELECT *,
       row_number() OVER (PARTITION BY gsp_id ORDER BY round(mean_utilisation, 9) DESC NULLS LAST,
                          month_no) = 1 AND mean_utilisation IS NOT NULL AS is_best,
       row_number() OVER (PARTITION BY gsp_id ORDER BY round(mean_utilisation, 9) NULLS LAST,
                          month_no) = 1 AND mean_utilisation IS NOT NULL AS is_worst
FROM (SELECT gsp_id, month(datetime_gmt)::INT AS month_no, avg(generation_mw) AS mean_generation_mw,
             avg(100 * generation_mw / nullif(capacity_mwp, 0)) AS mean_utilisation
      FROM regional GROUP BY ALL)
