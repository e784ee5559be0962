-- uses: financial_ratios, debt_schedule, company_years
WITH last_complete AS (
  FROM financial_ratios SEMI JOIN debt_schedule USING (cnpj)
  WHERE debt + ebitda_12m + interest_12m IS NOT NULL
  QUALIFY quarter_end = max(quarter_end) OVER (PARTITION BY cnpj)
)
SELECT
  cnpj, extra_curtailment_pct, quarter_end,
  greatest(debt / 3.5, (1.2 * interest_12m)::DOUBLE) AS required_ebitda,
  ebitda_12m - coalesce(lost_revenue, 0) * extra_curtailment_pct / 100 AS stressed_ebitda,
  stressed_ebitda - required_ebitda AS headroom, headroom < 0 AS breach
FROM (SELECT *, unnest([0, 50, 100]) AS extra_curtailment_pct FROM last_complete)
LEFT JOIN company_years USING (cnpj)
