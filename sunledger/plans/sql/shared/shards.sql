-- The rows of the files that are shards.
SELECT backtest_id, file_name, line_no, init_time,
       if(isnan(pred), NULL, pred) AS pred,
       if(isnan(p10), NULL, p10) AS p10,
       if(isnan(p90), NULL, p90) AS p90,
       horizon_hours, fold_year
FROM shard_rows
JOIN (SELECT h::INT AS horizon_hours, y::INT AS fold_year,
             format('Backtest{}_horizon_{}_year_{}.csv', infix, h, y) AS file_name
      FROM range(41) a(h), range(2016, 2023) b(y), (VALUES (''), ('_test')) c(infix))
     USING (file_name)
