-- uses: plant_samples
SELECT *
FROM (
  SELECT
    coalesce(id_subsistema, '?') AS subsystem, month, t AS peak_at,
    round(2 * sum(lost_mwh), 3)::DOUBLE AS peak_mw, count(DISTINCT id_ons) AS plants
  FROM plant_samples
  WHERE is_restricted
  GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY subsystem, month ORDER BY peak_mw DESC, peak_at) = 1
