-- uses: exact_plant_months
WITH rated AS (
  SELECT *, (rate * 10000)::BIGINT AS points,
    median(points) OVER (PARTITION BY source, uf, month) AS centre
  FROM exact_plant_months
  WHERE month IS NOT NULL AND uf IS NOT NULL AND rate IS NOT NULL
),
compared AS (
  SELECT *, count(*) OVER same_group AS peers,
    median(abs(points - centre)) OVER same_group AS spread
  FROM rated
  WINDOW same_group AS (PARTITION BY source, uf, month)
)
SELECT
  id_ons, source, month, uf, rate::DOUBLE AS curtailment_rate, peers,
  centre / 10000 AS median_rate, spread / 10000 AS median_deviation,
  peers >= 5 AND points - centre > 3 * spread AS outlier
FROM compared
