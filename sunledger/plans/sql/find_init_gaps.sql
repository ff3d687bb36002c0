-- uses: init_gaps
SELECT * FROM init_gaps
