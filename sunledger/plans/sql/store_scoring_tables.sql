-- uses: cell_values, regional
SELECT model, f.gsp_id, count(*) AS forecasts, count(generation_mw) AS observed_forecasts,
       min(target) AS first_target, max(target) AS last_target
FROM cell_values f LEFT JOIN regional r ON f.gsp_id = r.gsp_id AND target = datetime_gmt
WHERE quantile_name = 'pred' GROUP BY ALL
