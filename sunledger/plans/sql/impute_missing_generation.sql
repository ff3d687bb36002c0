-- uses: regional
WITH yields AS (SELECT *, generation_mw / capacity_mwp AS y FROM regional WHERE capacity_mwp > 0)
SELECT gsp_id, datetime_gmt, count(y) OVER series AS n_train,
       coalesce(sum(x * y) OVER series
                / nullif(sum(x * x) FILTER (y IS NOT NULL) OVER series, 0), 1) AS slope,
       slope * x * capacity_mwp AS imputed_mw
FROM yields
JOIN (SELECT datetime_gmt, y AS x FROM yields WHERE gsp_id = 0 AND y IS NOT NULL)
     USING (datetime_gmt)
WHERE gsp_id <> 0
WINDOW series AS (PARTITION BY gsp_id)
QUALIFY y IS NULL
