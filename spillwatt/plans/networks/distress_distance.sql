-- Breadth-first search from all distressed owners, one hop per step.
-- uses: plant_owner_bridge, material_fact_flags
WITH RECURSIVE links AS (
  SELECT DISTINCT x.cnpj AS a, y.cnpj AS b
  FROM plant_owner_bridge x JOIN plant_owner_bridge y USING (ceg)
),
owning AS (SELECT DISTINCT cnpj FROM plant_owner_bridge),
reached(cnpj, hops, nearest_cnpj) USING KEY (cnpj) AS (
  SELECT cnpj, 0, cnpj
  FROM owning WHERE cnpj IN (SELECT cnpj FROM material_fact_flags WHERE defaulted)
  UNION ALL
  SELECT b, min(hops) + 1, min(nearest_cnpj)
  FROM reached JOIN links ON a = cnpj
  WHERE b NOT IN (SELECT cnpj FROM recurring.reached)
  GROUP BY b
)
SELECT * FROM owning LEFT JOIN reached USING (cnpj)
