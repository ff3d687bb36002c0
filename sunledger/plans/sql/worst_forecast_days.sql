-- uses: errors
SELECT backtest_id, model,
       row_number() OVER (PARTITION BY backtest_id, model
                          ORDER BY round(mae, 9) DESC, target_date)::INT AS rank_no,
       target_date, n, mae, mbe
FROM (SELECT backtest_id, model, end_datetime_utc::DATE AS target_date, count(*) AS n,
             avg(abs(error)) AS mae, avg(error) AS mbe
      FROM errors WHERE error IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 5
