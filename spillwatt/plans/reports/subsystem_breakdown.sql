-- uses: exact_plant_months
SELECT
  (row_number() OVER (ORDER BY sum(lost) DESC, name))::INT AS position, name,
  round(sum(if(source = 'wind', lost, 0)) * 0.001, 1)::DOUBLE AS wind,
  round(sum(if(source = 'solar', lost, 0)) * 0.001, 1)::DOUBLE AS solar
FROM (SELECT *, coalesce(subsystem_name, '?') AS name FROM exact_plant_months)
GROUP BY name
