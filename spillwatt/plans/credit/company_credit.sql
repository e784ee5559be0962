-- uses: dim_company, company_years, debt_schedule, ratios_as_known, material_fact_flags
SELECT
  cnpj, razao_social, lost AS curtailed_mwh_12m,
  if(lost + made > 0, lost / (lost + made), NULL) AS curtailment_rate_12m,
  lost_revenue AS lost_revenue_12m, coalesce(due, 0)::DECIMAL(28, 2) AS bond_debt,
  next_maturity_year,
  quarter_end, leverage, coverage, coalesce(flagged, 0)::BIGINT AS flagged_facts_12m
FROM dim_company
LEFT JOIN company_years USING (cnpj)
LEFT JOIN (
  SELECT cnpj, sum(volume_due) AS due, min(maturity_year) AS next_maturity_year
  FROM debt_schedule
  GROUP BY cnpj
) USING (cnpj)
LEFT JOIN (
  FROM ratios_as_known
  WHERE NOT in_hindsight
  QUALIFY quarter_end = max(quarter_end) OVER (PARTITION BY cnpj)
) USING (cnpj)
LEFT JOIN (
  SELECT cnpj, sum(flagged_facts) AS flagged
  FROM material_fact_flags
  WHERE month BETWEEN '2025-04' AND '2026-03'
  GROUP BY cnpj
) USING (cnpj)
