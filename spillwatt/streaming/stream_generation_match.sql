-- uses: plant_samples, typed_generation
SELECT
  id_ons, hour_start, samples, round(made, 4)::DOUBLE AS observed_mwh,
  round(metered, 4)::DOUBLE AS generation_mwh, round(metered - made, 4)::DOUBLE AS gap_mwh
FROM (
  SELECT id_ons, date_trunc('hour', t) AS hour_start, count(*) AS samples, sum(made_mwh) AS made
  FROM plant_samples
  WHERE read_mw IS NOT NULL
  GROUP BY ALL
) JOIN (
  SELECT id_ons, date_trunc('hour', t) AS hour_start, sum(read_mw) AS metered
  FROM typed_generation
  WHERE read_mw IS NOT NULL
  GROUP BY ALL
) USING (id_ons, hour_start)
