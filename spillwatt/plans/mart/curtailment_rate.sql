-- uses: plant_monthly
SELECT id_ons, source, month, curtailed_mwh, gen_observed_mwh, curtailment_rate FROM plant_monthly
