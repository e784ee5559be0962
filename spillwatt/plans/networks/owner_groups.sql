-- Passes the least tax number along jointly owned plants until nothing changes.
-- uses: plant_owner_bridge, debt_schedule
WITH RECURSIVE links AS (
  SELECT DISTINCT x.cnpj AS a, y.cnpj AS b
  FROM plant_owner_bridge x JOIN plant_owner_bridge y USING (ceg)
  WHERE x.ownership_pct >= 20 AND y.ownership_pct >= 20
),
reached(cnpj, origin) AS (
  SELECT cnpj, cnpj FROM plant_owner_bridge
  UNION
  SELECT b, origin FROM reached JOIN links ON a = cnpj WHERE origin < b
),
members AS (SELECT cnpj, min(origin) AS group_id FROM reached GROUP BY cnpj)
SELECT
  cnpj, group_id, count(*) OVER (PARTITION BY group_id) AS group_companies, group_plants,
  coalesce(due, 0)::DECIMAL(28, 2) AS group_bond_debt
FROM members
JOIN (
  SELECT group_id, count(DISTINCT ceg) AS group_plants
  FROM members JOIN plant_owner_bridge USING (cnpj)
  GROUP BY group_id
) USING (group_id)
LEFT JOIN (
  SELECT group_id, sum(volume_due) AS due
  FROM members JOIN debt_schedule USING (cnpj) GROUP BY group_id
) USING (group_id)
