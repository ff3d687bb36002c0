-- uses: cells
SELECT backtest_id, model, init_time, file_id, count(*) OVER run - 1 AS replaced_files,
       count(*) AS cells, count(*) - count(hindcast) AS missing_cells, sum(hindcast) AS hindcast_sum
FROM (SELECT DISTINCT * FROM cells)
GROUP BY backtest_id, model, init_time, file_id
WINDOW run AS (PARTITION BY backtest_id, model, init_time)
QUALIFY file_id = max(file_id) OVER run
