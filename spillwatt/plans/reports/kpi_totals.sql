-- uses: exact_plant_months
SELECT
  round(coalesce(sum(lost) FILTER (source = 'wind'), 0) * 0.001, 1)::DOUBLE AS wind,
  round(coalesce(sum(lost) FILTER (source = 'solar'), 0) * 0.001, 1)::DOUBLE AS solar,
  round(coalesce(sum(lost), 0) * 0.001, 1)::DOUBLE AS total,
  round(if(sum(lost + made) > 0, 100 * sum(lost) / sum(lost + made), NULL)::DECIMAL(30, 11),
    1)::DOUBLE
    AS rate_pct,
  min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months
FROM exact_plant_months
