-- For each expected monthly period, the version that a load before 2026-04-01 sees (early) and the
-- one that a later load sees (late). Either may be null.
-- uses: expected_files, file_versions
SELECT
  dataset, file_period,
  any_value(v) FILTER (was_last) AS early, any_value(v) FILTER (is_last) AS late
FROM expected_files LEFT JOIN file_versions v USING (dataset, file_period)
WHERE dataset <> 'ons.capacity_factor'
GROUP BY dataset, file_period
