-- uses: slab_cells
SELECT * FROM slab_cells
