-- Raw model output, indexed by horizon.
SELECT file_id, backtest_id, model, init_time_utc AS init_time, target_datetime_utc AS target,
       date_diff('minute', init_time_utc, target_datetime_utc)::INT AS horizon_mins,
       gsp_id, output_label, if(isnan(hindcast), NULL, hindcast) AS hindcast
FROM run_cells
