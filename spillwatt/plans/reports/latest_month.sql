-- uses: plant_monthly
SELECT * FROM plant_monthly QUALIFY month = max(month) OVER ()
