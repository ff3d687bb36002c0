-- uses: cells
SELECT file_id, backtest_id, model, init_time, count(*) AS cells,
       count(*) - count(hindcast) AS missing_cells, sum(hindcast) AS hindcast_sum
FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL
