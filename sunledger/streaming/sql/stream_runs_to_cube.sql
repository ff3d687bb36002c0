-- uses: cells
SELECT backtest_id, model, gsp_id, count(DISTINCT init_time) AS inits, max(init_time) AS last_init,
       count(*) AS cells, count(*) - count(mw) AS missing_cells, sum(mw) AS hindcast_sum
FROM (SELECT backtest_id, model, gsp_id, init_time, horizon_mins, output_label,
             arg_min(hindcast, file_id) FILTER (hindcast IS NOT NULL) AS mw
      FROM cells GROUP BY ALL)
GROUP BY backtest_id, model, gsp_id
