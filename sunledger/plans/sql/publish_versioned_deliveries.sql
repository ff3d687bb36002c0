-- uses: delivered
SELECT backtest_id, model,
       'forecast_v=' || forecast_version || '__model_name_1=' || model_name_1
       || '__model_version_1=' || model_version_1
       || coalesce('__model_name_2=' || model_name_2 || '__model_version_2=' || model_version_2, '')
       || '__start_date=' || first_date || '__end_date=' || last_date || '.csv.gz'
           AS published_name,
       row_count
FROM (SELECT backtest_id, model, min(created)::DATE AS first_date, max(created)::DATE AS last_date,
             count(*) AS row_count
      FROM delivered GROUP BY backtest_id, model)
JOIN model_releases USING (model)
WHERE first_date IS NOT NULL
