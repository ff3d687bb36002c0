-- uses: cube_blend, regional
SELECT backtest_id, b.gsp_id, forecasting_creation_datetime_utc, start_datetime_utc,
       end_datetime_utc, capacity_mwp, generation_mw_p10, generation_mw_p90, b.generation_mw
FROM cube_blend b
JOIN regional r ON r.gsp_id = b.gsp_id AND datetime_gmt = forecasting_creation_datetime_utc
WHERE capacity_mwp IS NOT NULL
