-- uses: company_credit, company_monthly, plant_monthly, plant_weights, dim_plant, debt_schedule
WITH lost AS (
  SELECT cnpj, w.ceg, sum(curtailed_mwh * weight) AS mwh
  FROM plant_monthly JOIN plant_weights w USING (id_ons, source)
  WHERE month BETWEEN '2025-04' AND '2026-03'
  GROUP BY ALL
)
SELECT
  cnpj, razao_social, bond_debt, leverage, coverage, flagged_facts_12m,
  coalesce(monthly, []) AS monthly, coalesce(plants, []) AS plants,
  coalesce(maturities, []) AS maturities
FROM company_credit
LEFT JOIN (
  SELECT cnpj, list({
    month: month, curtailed_gwh: round((curtailed_mwh / 1000)::DECIMAL(30, 12), 1)::DOUBLE,
    rate_pct: round((curtailment_rate * 100)::DECIMAL(30, 12), 1)::DOUBLE} ORDER BY month) AS monthly
  FROM company_monthly
  WHERE month BETWEEN '2025-04' AND '2026-03'
  GROUP BY cnpj
) USING (cnpj)
LEFT JOIN (
  SELECT cnpj, list({
    ceg: ceg, plant_name: plant_name, ownership_pct: ownership_pct::DOUBLE,
    curtailed_gwh: round((coalesce(mwh, 0) / 1000)::DECIMAL(30, 12), 1)::DOUBLE} ORDER BY ceg)
    AS plants
  FROM plant_owner_bridge LEFT JOIN dim_plant USING (ceg) LEFT JOIN lost USING (cnpj, ceg)
  GROUP BY cnpj
) USING (cnpj)
LEFT JOIN (
  SELECT cnpj, list({maturity_year: maturity_year, volume_due: volume_due::DOUBLE}
    ORDER BY maturity_year NULLS LAST) AS maturities
  FROM debt_schedule
  GROUP BY cnpj
) USING (cnpj)
