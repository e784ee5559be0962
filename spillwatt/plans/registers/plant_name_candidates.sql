-- Compares every unresolved plant with every register entry of its state.
-- uses: plant_registry_match
WITH near AS (
  SELECT
    p.source, p.id_ons, r.ceg AS registry_ceg, r.plant_name AS registry_name,
    levenshtein(p.plain, r.plain)::INT AS distance
  FROM plain_names p
  JOIN plant_registry_match USING (source, id_ons)
  JOIN plain_names r ON r.source IS NULL AND r.uf = p.uf
  WHERE method = 'none' AND distance <= 2
)
SELECT
  source, id_ons,
  (row_number() OVER (PARTITION BY source, id_ons ORDER BY distance, registry_ceg))::INT
    AS position,
  registry_ceg, registry_name, distance
FROM near
QUALIFY position <= 3
