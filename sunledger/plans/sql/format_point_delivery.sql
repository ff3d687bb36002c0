-- uses: wide_cells, national
SELECT backtest_id, model, init_time AS forecasting_creation_datetime_utc,
       init_time + to_minutes(horizon_mins - 30) AS start_datetime_utc,
       init_time + to_minutes(horizon_mins) AS end_datetime_utc,
       CASE WHEN model <> 'hourly' THEN cell_value
            ELSE if(cell_value <= 0.000234::DOUBLE, 0, cell_value) * installedcapacity_mwp
       END AS generation_mw
FROM wide_cells JOIN national ON datetime_gmt = init_time
WHERE quantile_name = 'pred'
