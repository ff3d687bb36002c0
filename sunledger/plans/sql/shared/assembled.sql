-- uses: shards
WITH needed AS (
    SELECT backtest_id, len(list_distinct(list(horizon_hours) || [0])) AS horizons
    FROM shards GROUP BY ALL
), firsts AS (
    SELECT * FROM shards WHERE year(init_time) = fold_year
    QUALIFY row_number() OVER (PARTITION BY backtest_id, init_time, horizon_hours
                               ORDER BY file_name, line_no) = 1
)
SELECT backtest_id, init_time, horizon_hours * 60 AS horizon_mins, pred, p10, p90
FROM firsts JOIN needed USING (backtest_id)
QUALIFY count(pred + p10 + p90) OVER (PARTITION BY backtest_id, init_time) = horizons
