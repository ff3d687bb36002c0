-- uses: assembled, national
SELECT backtest_id, init_time, horizon_mins,
       if(pred <= 0.000234::DOUBLE, 0, pred) * installedcapacity_mwp AS pred,
       if(p10 <= 0.000234::DOUBLE, 0, p10) * installedcapacity_mwp AS p10,
       if(p90 <= 0.000234::DOUBLE, 0, p90) * installedcapacity_mwp AS p90,
       generation_mw AS actual_mw
FROM (SELECT * FROM assembled
      UNION ALL
      SELECT backtest_id, init_time, a.horizon_mins + 30,
             (a.pred + b.pred) / 2, (a.p10 + b.p10) / 2, (a.p90 + b.p90) / 2
      FROM assembled a JOIN assembled b USING (backtest_id, init_time)
      WHERE b.horizon_mins = a.horizon_mins + 60)
JOIN national ON datetime_gmt = init_time
