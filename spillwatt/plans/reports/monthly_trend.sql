-- uses: exact_plant_months
SELECT
  month,
  round(sum(if(source = 'wind', lost, 0)) * 0.001, 1)::DOUBLE AS wind,
  round(sum(if(source = 'solar', lost, 0)) * 0.001, 1)::DOUBLE AS solar
FROM exact_plant_months
GROUP BY month
