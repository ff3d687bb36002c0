-- uses: errors
WITH dated AS (SELECT *, end_datetime_utc::DATE AS target_date FROM errors WHERE error IS NOT NULL),
worst_days AS (
    SELECT backtest_id, model, target_date FROM dated GROUP BY backtest_id, model, target_date
    QUALIFY row_number() OVER (PARTITION BY backtest_id, model
                               ORDER BY round(avg(abs(error)), 9) DESC, target_date) <= 5
), chosen AS (
    SELECT backtest_id, model, target_date, created
    FROM dated JOIN worst_days USING (backtest_id, model, target_date)
    WHERE created IS NOT NULL GROUP BY backtest_id, model, target_date, created
    QUALIFY row_number() OVER (PARTITION BY backtest_id, model, target_date
                               ORDER BY round(sum(abs(error)), 8) DESC, created) = 1
)
SELECT backtest_id, c.model, target_date, created AS init_time, d.model AS series,
       end_datetime_utc, d.generation_mw, n.generation_mw AS observed_mw,
       d.generation_mw - n.generation_mw AS error_mw
FROM chosen c JOIN delivered d USING (backtest_id, created)
LEFT JOIN national n ON datetime_gmt = end_datetime_utc
