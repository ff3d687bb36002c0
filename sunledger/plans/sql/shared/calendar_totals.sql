-- uses: time_totals
SELECT grain, bucket_no::INT AS bucket_no, count(total_mw) AS timesteps,
       coalesce(avg(total_mw), 0) AS mean_total_mw
FROM (SELECT 'hour' AS grain, range AS bucket_no FROM range(24)
      UNION ALL SELECT 'month', range FROM range(1, 13))
LEFT JOIN (SELECT 'hour' AS grain, hour(datetime_gmt) AS bucket_no, total_mw FROM time_totals
           UNION ALL SELECT 'month', month(datetime_gmt), total_mw FROM time_totals)
     USING (grain, bucket_no)
GROUP BY ALL
