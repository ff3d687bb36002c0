-- uses: region_means
SELECT include_national, top_n, least(top_n, coalesce(len(means), 0)) AS regions,
       100 * list_sum(means[:top_n]) / nullif(list_sum(means), 0) AS share_pct
FROM (SELECT include_national,
             (SELECT list(mean_generation_mw ORDER BY mean_generation_mw DESC) FROM region_means
              WHERE mean_generation_mw IS NOT NULL AND (include_national OR gsp_id <> 0)) AS means
      FROM (VALUES (true), (false)) choices(include_national)),
     (VALUES (10), (50), (100)) sizes(top_n)
