SELECT
  * REPLACE (nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS cnpj),
  count(*) OVER bond AS offers,
  CASE WHEN issue_date > '2026-03-31' THEN 'planned'
       WHEN maturity <= '2026-03-31' THEN 'matured'
       ELSE 'outstanding' END AS status
FROM debenture_offers
WINDOW bond AS (PARTITION BY isin, if(isin <> '', NULL, offer_id))
QUALIFY offer_id = max(offer_id) OVER bond
