-- uses: filled_grid
SELECT * FROM filled_grid
