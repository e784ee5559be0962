-- uses: exact_plant_months
WITH pairs AS (
  SELECT
    id_ons, source, m.month, m.rate, e.rate AS earlier_rate, e.lost, e.made,
    date_diff('month', (e.month || '-01')::DATE, (m.month || '-01')::DATE) AS age
  FROM exact_plant_months m JOIN exact_plant_months e USING (id_ons, source)
  WHERE age BETWEEN 0 AND 12
)
SELECT
  id_ons, source, month, rate::DOUBLE AS curtailment_rate,
  (rate - max(earlier_rate) FILTER (age = 1))::DOUBLE AS rate_change_1m,
  (rate - max(earlier_rate) FILTER (age = 12))::DOUBLE AS rate_change_12m,
  count(*) FILTER (age < 12) AS months_12m,
  (sum(lost) FILTER (age < 12))::DOUBLE AS curtailed_mwh_12m,
  curtailed_mwh_12m / nullif(greatest(sum(lost + made) FILTER (age < 12), 0), 0) AS rate_12m
FROM pairs
GROUP BY id_ons, source, month, rate
