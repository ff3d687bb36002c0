-- uses: cell_values, regional
SELECT backtest_id, model, f.gsp_id, init_time, target, horizon_mins, mw, capacity_mwp,
       generation_mw AS observed, mw - generation_mw AS error
FROM cell_values f JOIN regional r ON f.gsp_id = r.gsp_id AND target = datetime_gmt
WHERE quantile_name = 'pred' AND generation_mw IS NOT NULL
