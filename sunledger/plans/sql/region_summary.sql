-- uses: region_means
SELECT * FROM region_means
