-- uses: regional
WITH span AS (SELECT min(datetime_gmt) AS opens, max(datetime_gmt) AS closes FROM regional),
statuses AS (
    SELECT gsp_id, CASE WHEN count(*) > count(DISTINCT datetime_gmt) THEN 'repeated'
                        WHEN bool_or(datetime_gmt = opens) THEN 'ok'
                        WHEN bool_or(datetime_gmt = opens + to_minutes(30)) THEN 'seeded'
                        ELSE 'unseeded' END AS status
    FROM span, (region_readings SEMI JOIN regional USING (gsp_id, datetime_gmt, updated_gmt))
    GROUP BY gsp_id
), grid AS (
    SELECT gsp_id, status, step, status IN ('ok', 'seeded') AS usable,
           if(status = 'seeded' AND step = opens, opens + to_minutes(30), step) AS as_of
    FROM statuses, (SELECT opens, unnest(generate_series(opens, closes, to_minutes(30))) AS step
                    FROM span)
)
SELECT step AS datetime_gmt, g.gsp_id, if(usable, generation_mw, 0) AS generation_mw,
       if(usable, capacity_mwp, 0) AS capacity_mwp,
       if(usable, installedcapacity_mwp, 0) AS installedcapacity_mwp, status
FROM grid g ASOF LEFT JOIN regional r ON g.gsp_id = r.gsp_id AND as_of >= r.datetime_gmt
