-- uses: cube_blend, national
SELECT backtest_id, forecasting_creation_datetime_utc, start_datetime_utc, end_datetime_utc,
       capacity_mwp, generation_mw_p10, generation_mw_p90, b.generation_mw
FROM cube_blend b JOIN national ON datetime_gmt = forecasting_creation_datetime_utc
WHERE b.gsp_id = 0 AND capacity_mwp IS NOT NULL
