-- uses: regional
SELECT datetime_gmt, coalesce(sum(generation_mw), 0) AS total_mw FROM regional GROUP BY ALL
