-- uses: wide_cells
SELECT * FROM wide_cells
