-- Which plants, and which restriction reason, are behind each borrower's curtailment?
WITH reasons AS (
  SELECT ceg, reason, sum(curtailed_mwh) AS mwh
  FROM mart_plant_losses
  WHERE reason IS NOT NULL
  GROUP BY ceg, reason
),
plants AS (
  SELECT ceg, sum(mwh) AS mwh, min_by(reason, struct(-round(mwh, 4), reason)) AS main_reason
  FROM reasons
  GROUP BY ceg
),
holdings AS (
  SELECT cnpj, ceg, ownership_pct, mwh * double(ownership_pct) / 100 AS curtailed_mwh, main_reason
  FROM bridge_plant_owner JOIN plants USING (ceg)
  WHERE cnpj IN (SELECT cnpj FROM mart_debt_schedule)
)
SELECT
  cnpj, ceg, ownership_pct, curtailed_mwh, try_divide(curtailed_mwh, total) AS borrower_share,
  main_reason
FROM holdings
JOIN (SELECT cnpj, sum(curtailed_mwh) AS total FROM holdings GROUP BY cnpj) USING (cnpj)
