-- uses: delivered, national
SELECT backtest_id, model, lead_hours, end_datetime_utc, created AS init_time,
       generation_mw_p10, generation_mw_p90, f.generation_mw, n.generation_mw AS observed_mw
FROM (SELECT backtest_id, model, end_datetime_utc, created,
             avg(generation_mw_p10) AS generation_mw_p10,
             avg(generation_mw_p90) AS generation_mw_p90, avg(generation_mw) AS generation_mw
      FROM delivered WHERE generation_mw IS NOT NULL GROUP BY ALL) f
JOIN (SELECT unnest([0, 1, 2, 4, 8, 12, 24, 36]) AS lead_hours)
  ON created <= end_datetime_utc - to_hours(lead_hours)
LEFT JOIN national n ON end_datetime_utc = datetime_gmt
QUALIFY created = max(created) OVER (PARTITION BY backtest_id, model, lead_hours, end_datetime_utc)
