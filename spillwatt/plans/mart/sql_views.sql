-- The default analysis: energy lost per restricted half hour in each region.
-- uses: exact_plant_months
SELECT
  subsystem, source, count(*) AS plants, sum(n)::BIGINT AS samples,
  sum(hits)::BIGINT AS restricted_samples,
  sum(mwh)::DOUBLE AS curtailed_mwh,
  curtailed_mwh / nullif(sum(hits), 0) AS mwh_per_restricted_sample
FROM (
  SELECT source, id_ons, coalesce(min(subsystem), '?') AS subsystem, sum(lost) AS mwh
  FROM exact_plant_months
  GROUP BY source, id_ons
) JOIN (
  SELECT source, id_ons, count(*) AS n, count(*) FILTER (is_restricted) AS hits
  FROM typed_samples
  GROUP BY ALL
) USING (source, id_ons)
GROUP BY subsystem, source
