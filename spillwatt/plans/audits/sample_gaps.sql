-- uses: plant_samples
SELECT *, (date_diff('second', last_seen, next_seen) - 1) // 1800 AS missing_samples
FROM (
  SELECT source, id_ons, t AS last_seen,
    lead(t) OVER (PARTITION BY source, id_ons ORDER BY t) AS next_seen
  FROM plant_samples
)
WHERE next_seen > last_seen + INTERVAL 30 MINUTE
