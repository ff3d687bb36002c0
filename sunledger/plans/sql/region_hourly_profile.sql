-- uses: regional
SELECT *,
       row_number() OVER (PARTITION BY gsp_id ORDER BY round(mean_generation_mw, 9) DESC NULLS LAST,
                          hour_of_day) = 1 AND mean_generation_mw IS NOT NULL AS is_peak
FROM (SELECT gsp_id, hour(datetime_gmt)::INT AS hour_of_day,
             avg(generation_mw) AS mean_generation_mw
      FROM regional GROUP BY ALL)
