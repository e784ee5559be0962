-- Each sampled plant's owners with their share as a weight.
-- uses: plant_registry_match, plant_owner_bridge
SELECT source, id_ons, ceg, cnpj, ownership_pct, ownership_pct::DOUBLE / 100 AS weight
FROM plant_registry_match JOIN plant_owner_bridge ON ceg = registry_ceg
