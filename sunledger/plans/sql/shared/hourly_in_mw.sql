-- uses: forecasts, national
SELECT backtest_id, init_time, horizon_mins,
       if(pred <= 0.000234::DOUBLE, 0, pred) * installedcapacity_mwp AS pred,
       if(p10 <= 0.000234::DOUBLE, 0, p10) * installedcapacity_mwp AS p10,
       if(p90 <= 0.000234::DOUBLE, 0, p90) * installedcapacity_mwp AS p90,
       generation_mw AS actual_mw
FROM forecasts JOIN national ON datetime_gmt = init_time
WHERE model = 'hourly'
