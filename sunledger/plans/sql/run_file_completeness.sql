-- uses: cells
SELECT file_id, backtest_id, model, init_time, count(*) AS cells,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) - count(hindcast) AS missing_cells,
       count(DISTINCT gsp_id) * count(DISTINCT output_label) * max(horizons) AS expected_cells,
       count(*) = expected_cells AND missing_cells = 0 AS is_complete
FROM (SELECT *, count(*) AS copies FROM cells GROUP BY ALL)
JOIN (SELECT backtest_id, model, count(DISTINCT horizon_mins) AS horizons FROM cells GROUP BY ALL)
     USING (backtest_id, model)
GROUP BY file_id, backtest_id, model, init_time
