-- uses: typed_samples
SELECT
  coalesce(id_subsistema, '?') AS subsystem, date_trunc('hour', t) - to_hours(back) AS window_start,
  count(*) AS samples, count(*) FILTER (is_restricted) AS restricted_samples,
  sum(lost_mwh)::DOUBLE AS curtailed_mwh
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM typed_samples WHERE t IS NOT NULL)
GROUP BY ALL
