-- uses: errors
SELECT backtest_id, model, horizon_mins, count(*) AS n, avg((low < 0)::INT) AS below_p10,
       avg((high > 0)::INT) AS above_p90,
       avg(generation_mw_p90 - generation_mw_p10) AS mean_width_mw,
       avg(if(low > 0, 0.1, -0.9) * low) AS pinball_p10,
       avg(if(high > 0, 0.9, -0.1) * high) AS pinball_p90
FROM (SELECT *, observed - generation_mw_p10 AS low, observed - generation_mw_p90 AS high
      FROM errors)
WHERE created IS NOT NULL AND low + high IS NOT NULL AND observed > 0 GROUP BY ALL
