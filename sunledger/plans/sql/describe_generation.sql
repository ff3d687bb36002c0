-- uses: regional
SELECT gsp_id, measure_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM (SELECT gsp_id, unnest(['generation_mw', 'capacity_utilisation']) AS measure_name,
             unnest([generation_mw, 100 * generation_mw / nullif(capacity_mwp, 0)]) AS v
      FROM regional)
GROUP BY ALL
