-- uses: plant_monthly
SELECT id_ons, source, month, gen_observed_mwh, generation_mwh FROM plant_monthly
