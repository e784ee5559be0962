-- uses: plant_monthly
SELECT * REPLACE (NULL::DOUBLE AS generation_mwh) FROM plant_monthly WHERE source = 'solar'
