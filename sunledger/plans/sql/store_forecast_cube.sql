-- uses: cells
SELECT backtest_id, model, strftime(init_time, '%Y-%m') AS year_month, count(*) AS cells,
       count(*) - count(hindcast) AS missing_cells, count(DISTINCT init_time) AS inits,
       count(DISTINCT gsp_id) AS regions, min(horizon_mins) AS min_horizon_mins,
       max(horizon_mins) AS max_horizon_mins, sum(hindcast) AS hindcast_sum
FROM cells GROUP BY ALL
