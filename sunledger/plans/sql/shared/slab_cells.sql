SELECT slab_id, (generate_subscripts(hindcast, 1) - 1)::INT AS position_no, backtest_id,
       coalesce(forecast_init_time, init_time_utc) AS init_time, gsp_id,
       try(decode(s.output_label)) AS output_label, unnest(s.horizon_mins) AS horizon_mins,
       unnest([if(isnan(mw), NULL, mw) FOR mw IN s.hindcast]) AS hindcast
FROM cube_slabs s
WHERE init_time IS NOT NULL AND try(decode(s.output_label)) IS NOT NULL
  AND len(s.horizon_mins) = len(s.hindcast)
