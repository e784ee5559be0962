-- uses: loaded_marts
SELECT * EXCLUDE (loads) FROM loaded_marts WHERE loads = 1
