-- uses: shards
WITH held_out AS (
    SELECT DISTINCT backtest_id, fold_year, horizon_hours, init_time FROM shards
    WHERE year(init_time) = fold_year
), expected AS (
    SELECT backtest_id, y::INT AS fold_year, h::INT AS horizon_hours
    FROM (SELECT DISTINCT backtest_id FROM shard_rows), range(2016, 2023) a(y), range(41) b(h)
), lacking AS (
    SELECT backtest_id, fold_year, horizon_hours, count(*) AS absent
    FROM (SELECT e.*, init_time FROM expected e JOIN held_out z USING (backtest_id, fold_year)
          WHERE z.horizon_hours = 0
          EXCEPT SELECT * FROM held_out)
    GROUP BY ALL
)
SELECT backtest_id, fold_year, horizon_hours, count(DISTINCT file_name) AS files,
       count(file_name) AS row_count,
       count(DISTINCT init_time) FILTER (year(init_time) = fold_year) AS held_out_inits,
       count(*) FILTER (year(init_time) = fold_year AND pred + p10 + p90 IS NULL)
           AS incomplete_rows,
       coalesce(max(absent), 0) AS absent_inits
FROM expected
LEFT JOIN shards USING (backtest_id, fold_year, horizon_hours)
LEFT JOIN lacking USING (backtest_id, fold_year, horizon_hours)
GROUP BY backtest_id, fold_year, horizon_hours
