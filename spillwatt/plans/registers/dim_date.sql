-- uses: typed_samples
WITH days AS (
  SELECT unnest(generate_series(min(t::DATE), max(t::DATE), INTERVAL 1 DAY))::DATE AS day
  FROM typed_samples
)
SELECT
  day, strftime(day, '%Y-%m') AS month, quarter(day)::INT AS quarter, isodow(day) > 5 AS weekend,
  count(t) AS samples, count(DISTINCT nullif(id_ons, '')) AS plants
FROM days LEFT JOIN typed_samples ON t::DATE = day
GROUP BY day
