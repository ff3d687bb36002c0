-- uses: wide_cells, national
SELECT backtest_id, model, init_time AS forecasting_creation_datetime_utc,
       init_time + to_minutes(to_end - 30) AS start_datetime_utc,
       init_time + to_minutes(to_end) AS end_datetime_utc,
       arg_min(mw, (line_no, column_no)) FILTER (quantile_name = 'p10') AS generation_mw_p10,
       arg_min(mw, (line_no, column_no)) FILTER (quantile_name = 'p90') AS generation_mw_p90,
       arg_min(mw, (line_no, column_no)) FILTER (quantile_name = 'pred') AS generation_mw
FROM (SELECT wide_cells.*, horizon_mins + if(model = 'hourly', 30, 0) AS to_end,
             CASE WHEN model <> 'hourly' THEN cell_value
                  ELSE if(cell_value <= 0.000244::DOUBLE, 0, cell_value) * installedcapacity_mwp
             END AS mw
      FROM wide_cells JOIN national ON datetime_gmt = init_time)
WHERE quantile_name IS NOT NULL AND mw IS NOT NULL
GROUP BY ALL
