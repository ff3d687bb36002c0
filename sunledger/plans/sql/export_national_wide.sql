-- uses: cell_values
WITH chosen AS (SELECT * FROM cell_values WHERE gsp_id = 0),
headers AS (
    SELECT *, row_number() OVER (PARTITION BY backtest_id, model
                                 ORDER BY quantile_name <> 'pred', quantile_name, horizon_mins
                                 )::INT AS column_no,
           concat_ws(' ', nullif(quantile_name, 'pred'), horizon_mins / 60, 'Hour Forecast')
               AS header
    FROM (SELECT DISTINCT backtest_id, model, quantile_name, horizon_mins FROM chosen)
)
SELECT backtest_id, model, init_time, column_no, header, mw AS value_mw
FROM (SELECT DISTINCT backtest_id, model, init_time FROM chosen)
JOIN headers USING (backtest_id, model)
LEFT JOIN chosen USING (backtest_id, model, init_time, quantile_name, horizon_mins)
