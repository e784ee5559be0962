-- uses: exact_plant_months
SELECT
  (row_number() OVER (ORDER BY sum(lost) DESC, uf, name))::INT AS position,
  uf, name, name || ' (' || uf || ')' AS label, round(sum(lost) * 0.001, 1)::DOUBLE AS total
FROM (SELECT coalesce(uf, '?') AS uf, coalesce(uf_name, '?') AS name, lost FROM exact_plant_months)
GROUP BY uf, name
QUALIFY position <= 10
