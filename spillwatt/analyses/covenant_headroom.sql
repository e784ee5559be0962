-- How much EBITDA can each borrower lose before a breach, today and with more curtailment?
SELECT
  cnpj,
  extra_curtailment_pct,
  quarter_end,
  required_ebitda,
  double(ebitda_12m) - lost_revenue_12m * extra_curtailment_pct / 100 AS stressed_ebitda,
  stressed_ebitda - required_ebitda AS headroom,
  headroom < 0 AS breach
FROM mart_covenant_basis
LATERAL VIEW explode(array(0, 50, 100)) AS extra_curtailment_pct
WHERE cnpj IN (SELECT cnpj FROM mart_debt_schedule)
