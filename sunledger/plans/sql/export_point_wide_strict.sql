-- uses: slab_cells
WITH chosen AS (
    SELECT * FROM slab_cells
    WHERE gsp_id = 0 AND output_label = 'forecast_mw' AND horizon_mins IS NOT NULL
)
SELECT backtest_id, init_time,
       CASE WHEN horizon_mins % 60 = 0 THEN (horizon_mins // 60)::TEXT
            ELSE (horizon_mins / 60)::TEXT END || ' Hour Forecast' AS header,
       hindcast AS value_mw
FROM (SELECT DISTINCT backtest_id, init_time FROM chosen)
JOIN (SELECT DISTINCT backtest_id, horizon_mins FROM chosen) USING (backtest_id)
LEFT JOIN chosen USING (backtest_id, init_time, horizon_mins)
WHERE backtest_id NOT IN (SELECT backtest_id FROM chosen
                          GROUP BY backtest_id, init_time, horizon_mins HAVING count(*) > 1)
