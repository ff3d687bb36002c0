-- uses: delivered
SELECT backtest_id, model,
       CASE WHEN horizon_mins IS NULL OR start_datetime_utc IS NULL THEN 'missing_time'
            WHEN start_datetime_utc + to_minutes(30) <> end_datetime_utc THEN 'bad_period'
            WHEN horizon_mins NOT BETWEEN 0 AND 2880 THEN 'bad_horizon'
            WHEN generation_mw IS NULL THEN 'missing_value'
            WHEN generation_mw < 0 OR generation_mw > capacity_mwp THEN 'out_of_range'
            WHEN generation_mw < generation_mw_p10 OR generation_mw > generation_mw_p90
            THEN 'crossed'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count
FROM delivered GROUP BY ALL
