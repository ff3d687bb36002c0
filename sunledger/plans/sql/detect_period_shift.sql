-- uses: delivered, national
WITH observed AS (
    SELECT datetime_gmt - to_minutes(shift_mins) AS end_datetime_utc, shift_mins,
           generation_mw AS observed
    FROM national, (SELECT unnest([-60, -30, 0, 30, 60]) AS shift_mins)
    QUALIFY count(generation_mw) OVER (PARTITION BY end_datetime_utc) = 5
), scores AS (
    SELECT backtest_id, model, batch_no, shift_mins, count(*) AS n,
           avg(abs(generation_mw - observed)) AS mae,
           min(mae) OVER (PARTITION BY backtest_id, model, batch_no) AS least_mae
    FROM delivered JOIN observed USING (end_datetime_utc)
    WHERE generation_mw IS NOT NULL GROUP BY backtest_id, model, batch_no, shift_mins
)
SELECT * EXCLUDE (least_mae),
       row_number() OVER (PARTITION BY backtest_id, model, batch_no
                          ORDER BY mae > least_mae + 1e-6, abs(shift_mins), shift_mins) = 1 AS is_best
FROM scores
