-- uses: wide_cells, national
SELECT backtest_id, model, init_time AS forecasting_creation_datetime_utc,
       init_time + to_minutes(horizon_mins - 30) AS start_datetime_utc,
       init_time + to_minutes(horizon_mins) AS end_datetime_utc, capacity_mwp,
       arg_min(cell_value, (line_no, column_no)) FILTER (quantile_name = 'p10')
           AS generation_mw_p10,
       arg_min(cell_value, (line_no, column_no)) FILTER (quantile_name = 'p90')
           AS generation_mw_p90,
       arg_min(cell_value, (line_no, column_no)) FILTER (quantile_name = 'pred') AS generation_mw
FROM wide_cells JOIN national ON datetime_gmt = init_time
WHERE model <> 'hourly' AND quantile_name IS NOT NULL AND cell_value IS NOT NULL
  AND capacity_mwp IS NOT NULL
GROUP BY ALL
