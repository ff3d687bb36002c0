-- uses: errors
SELECT backtest_id, model, horizon_mins, count(*) AS n, avg(abs(error)) AS mae,
       avg(abs(b.generation_mw - observed)) AS baseline_mae,
       mae / nullif(baseline_mae, 0) AS mae_ratio
FROM errors JOIN national b
  ON datetime_gmt = end_datetime_utc - to_days(greatest(1, ceil(horizon_mins / 1440))::INT)
WHERE horizon_mins + error + b.generation_mw IS NOT NULL
GROUP BY backtest_id, model, horizon_mins
