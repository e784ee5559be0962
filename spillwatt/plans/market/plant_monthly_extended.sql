-- uses: plant_monthly, plant_registry_match, capacity_factor_monthly
-- uses: availability_monthly, plant_revenue_monthly
SELECT
  id_ons, source, month, registry_ceg, curtailed_mwh, gen_observed_mwh, generation_mwh,
  curtailment_rate, capacity_factor, availability, revenue, lost_revenue
FROM plant_monthly
LEFT JOIN plant_registry_match USING (id_ons, source)
LEFT JOIN (SELECT ceg AS registry_ceg, month, capacity_factor FROM capacity_factor_monthly)
  USING (registry_ceg, month)
LEFT JOIN availability_monthly USING (id_ons, month)
LEFT JOIN plant_revenue_monthly USING (id_ons, source, month)
