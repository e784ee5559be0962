-- uses: stake_declarations
SELECT
  ceg, cnpj, ownership_pct, count(*) OVER plant AS owners,
  (sum(ownership_pct) OVER plant)::DECIMAL(19, 4) AS plant_total_pct,
  abs(plant_total_pct - 100) <= 0.01 AS complete
FROM (FROM stake_declarations QUALIFY stake_id = max(stake_id) OVER (PARTITION BY ceg, cnpj))
WHERE ceg NOT IN ('', '-') AND ownership_pct > 0
WINDOW plant AS (PARTITION BY ceg)
