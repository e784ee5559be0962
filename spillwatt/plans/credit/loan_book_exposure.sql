-- uses: exact_plant_months, plant_revenue_monthly, plant_weights
WITH bonds AS (
  SELECT
    upper(trim(isin)) AS code, nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS issuer,
    CASE WHEN issue_date > '2026-03-31' THEN 'planned' WHEN maturity <= '2026-03-31' THEN 'matured'
         ELSE 'outstanding' END AS bond_status
  FROM debenture_offers
  WHERE code <> ''
  QUALIFY offer_id = max(offer_id) OVER (PARTITION BY code)
),
positions AS (
  SELECT position_id, coalesce(issuer, named) AS cnpj, principal, bond_status,
    coalesce(issuer <> named, false) AS borrower_conflict
  FROM (SELECT *, nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS named FROM loan_book)
  LEFT JOIN bonds ON code = upper(trim(isin))
),
holdings AS (
  SELECT
    cnpj, w.ceg, sum(lost * weight) AS lost, sum(made * weight) AS made,
    sum(revenue * weight) AS earned, sum(lost_revenue * weight) AS forgone
  FROM exact_plant_months
  JOIN plant_revenue_monthly USING (id_ons, source, month)
  JOIN plant_weights w USING (id_ons, source)
  WHERE month BETWEEN '2025-04' AND '2026-03'
  GROUP BY cnpj, w.ceg
),
portfolios AS (
  SELECT
    cnpj, count(*) AS n, first(ceg ORDER BY round(forgone, 2) DESC, ceg) AS worst_ceg,
    sum(lost) AS curtailed_mwh_12m,
    if(sum(lost + made) > 0, sum(lost) / sum(lost + made), NULL) AS curtailment_rate_12m,
    sum(forgone) AS lost_revenue_12m,
    if(sum(earned + forgone) > 0, sum(forgone) / sum(earned + forgone), NULL) AS lost_revenue_share
  FROM holdings
  GROUP BY cnpj
)
SELECT
  positions.*,
  CASE WHEN cnpj IS NULL THEN 'unknown_borrower' WHEN n IS NULL THEN 'no_plants' ELSE 'mapped' END
    AS mapping,
  coalesce(n, 0) AS plants, portfolios.* EXCLUDE (cnpj, n),
  if(principal < 0, 0, principal) * lost_revenue_share AS exposed_principal
FROM positions LEFT JOIN portfolios USING (cnpj)
