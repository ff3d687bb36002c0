SELECT backtest_id, model, batch_no, forecasting_creation_datetime_utc AS created,
       start_datetime_utc, end_datetime_utc,
       date_diff('minute', created, end_datetime_utc)::INT AS horizon_mins,
       if(isnan(capacity_mwp), NULL, capacity_mwp) AS capacity_mwp,
       if(isnan(generation_mw_p10), NULL, generation_mw_p10) AS generation_mw_p10,
       if(isnan(generation_mw_p90), NULL, generation_mw_p90) AS generation_mw_p90,
       if(isnan(generation_mw), NULL, generation_mw) AS generation_mw
FROM deliveries
