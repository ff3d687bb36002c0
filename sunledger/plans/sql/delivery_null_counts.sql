-- uses: delivered
SELECT backtest_id, model,
       unnest(['forecasting_creation_datetime_utc', 'start_datetime_utc', 'end_datetime_utc',
               'capacity_mwp', 'generation_mw_p10', 'generation_mw_p90',
               'generation_mw']) AS column_name,
       count(*) - unnest([count(created), count(start_datetime_utc), count(end_datetime_utc),
                          count(capacity_mwp), count(generation_mw_p10), count(generation_mw_p90),
                          count(generation_mw)]) AS missing_count
FROM delivered GROUP BY backtest_id, model
