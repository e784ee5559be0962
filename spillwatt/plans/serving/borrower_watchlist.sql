-- uses: debt_schedule, borrower_curtailment_at_risk, revenue_at_risk, covenant_headroom
SELECT
  cnpj, bond_debt, lost AS curtailed_mwh, ceg AS top_ceg, main_reason, total_loss, daily_loss_p95,
  headroom, first_breach_pct
FROM (SELECT cnpj, sum(volume_due)::DECIMAL(28, 2) AS bond_debt FROM debt_schedule GROUP BY cnpj)
LEFT JOIN (
  SELECT cnpj, ceg, main_reason, sum(curtailed_mwh) OVER (PARTITION BY cnpj) AS lost
  FROM borrower_curtailment_at_risk
  QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY round(curtailed_mwh, 4) DESC, ceg) = 1
) USING (cnpj)
LEFT JOIN revenue_at_risk USING (cnpj)
LEFT JOIN (
  SELECT
    cnpj, arg_min(headroom, extra_curtailment_pct) AS headroom,
    min(extra_curtailment_pct) FILTER (breach) AS first_breach_pct
  FROM covenant_headroom
  GROUP BY cnpj
) USING (cnpj)
