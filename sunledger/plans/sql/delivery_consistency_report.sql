-- uses: delivered
SELECT backtest_id, model, count(*) AS row_count, count(DISTINCT created) AS distinct_inits,
       count(DISTINCT start_datetime_utc) AS distinct_starts,
       bool_or(start_datetime_utc IS NULL OR horizon_mins + capacity_mwp + generation_mw_p10
               + generation_mw_p90 + generation_mw IS NULL) AS any_missing,
       count(*) FILTER (coalesce(horizon_mins, -1) NOT BETWEEN 0 AND 2880)
           AS unexpected_horizon_rows,
       min(created)::DATE AS first_date, max(created)::DATE AS last_date,
       last_date - first_date + 1 - count(DISTINCT created::DATE) AS empty_days
FROM delivered GROUP BY backtest_id, model
