-- uses: curtailment_at_risk, revenue_at_risk, covenant_headroom
-- Each borrower's curtailment at risk, revenue at risk and covenant headroom, side by side.
WITH borrowers AS (
  SELECT cnpj, CAST(sum(volume_due) AS DECIMAL(28, 2)) AS bond_debt
  FROM mart_debt_schedule
  GROUP BY cnpj
),
curtailment AS (
  SELECT
    cnpj,
    sum(curtailed_mwh) AS curtailed_mwh,
    min(struct(-round(curtailed_mwh, 4), ceg, main_reason)) AS top
  FROM curtailment_at_risk
  GROUP BY cnpj
),
covenants AS (
  SELECT
    cnpj,
    max(headroom) FILTER (WHERE extra_curtailment_pct = 0) AS headroom,
    min(extra_curtailment_pct) FILTER (WHERE breach) AS first_breach_pct
  FROM covenant_headroom
  GROUP BY cnpj
)
SELECT
  cnpj, bond_debt, curtailed_mwh, top.ceg AS top_ceg, top.main_reason, total_loss, daily_loss_p95,
  headroom, first_breach_pct
FROM borrowers
LEFT JOIN curtailment USING (cnpj)
LEFT JOIN revenue_at_risk USING (cnpj)
LEFT JOIN covenants USING (cnpj)
