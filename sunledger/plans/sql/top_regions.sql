-- uses: region_means
SELECT row_number() OVER (ORDER BY round(mean_generation_mw, 9) DESC NULLS LAST, gsp_id)::INT
           AS rank_no,
       gsp_id, mean_generation_mw, capacity_factor
FROM region_means QUALIFY rank_no <= 10
