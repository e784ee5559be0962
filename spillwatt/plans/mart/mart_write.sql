-- uses: plant_monthly
SELECT count(*) AS rows_written FROM plant_monthly
