-- uses: plant_samples
WITH running AS (
  SELECT
    source, id_ons, t::DATE AS day, t,
    round(sum(lost_mwh) OVER (PARTITION BY source, id_ons, t::DATE ORDER BY t), 4)::DOUBLE AS total
  FROM plant_samples
  WHERE is_restricted
)
SELECT
  source, id_ons, day, min(t) FILTER (total >= 100) AS alert_at,
  arg_min(total, t) FILTER (total >= 100) AS mwh_at_alert, arg_max(total, t) AS day_mwh
FROM running
GROUP BY ALL
HAVING alert_at IS NOT NULL
