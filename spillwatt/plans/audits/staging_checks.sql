-- uses: every_sample
WITH periods AS (
  SELECT
    source, file_period, count(*) AS row_count,
    count(*) - count(nullif(id_ons, '')) AS missing_ids,
    count(*) - count(t) AS bad_times,
    count(*) - count(read_mw) AS bad_numbers,
    count(*) FILTER (read_mw < 0) AS negative_values
  FROM every_sample
  GROUP BY ALL
)
SELECT
  *,
  10 * row_count * count(*) OVER same_source >= 9 * sum(row_count) OVER same_source AS floor_ok,
  100 * greatest(missing_ids, bad_times, bad_numbers) <= row_count AS nulls_ok
FROM periods
WINDOW same_source AS (PARTITION BY source)
