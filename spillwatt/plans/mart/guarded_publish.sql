-- A mart built from samples can only be empty or have a rate out of range.
-- uses: typed_samples
WITH attempts(attempt) AS (VALUES (1), (2)),
candidates AS (
  SELECT attempt, sum(lost_mwh) AS lost, sum(lost_mwh + made_mwh) AS possible
  FROM attempts JOIN typed_samples ON attempt = 2 OR file_period <= '2026-01'
  WHERE id_ons <> ''
  GROUP BY attempt, id_ons, source, month
),
judged AS (
  SELECT
    attempt, count(lost) AS candidate_rows, sum(round(lost, 3))::DOUBLE AS mwh,
    CASE WHEN count(lost) = 0 THEN ['non_empty']
         WHEN bool_or(possible > 0 AND lost * 100000 >= possible * 100005) THEN ['rate_in_0_1']
         ELSE [] END AS failed_checks,
    len(failed_checks) = 0 AS published
  FROM attempts LEFT JOIN candidates USING (attempt)
  GROUP BY attempt
)
SELECT
  attempt, candidate_rows, failed_checks, published,
  arg_max(candidate_rows, attempt) FILTER (published) OVER (ORDER BY attempt) AS live_rows,
  arg_max(mwh, attempt) FILTER (published) OVER (ORDER BY attempt) AS live_curtailed_mwh
FROM judged
