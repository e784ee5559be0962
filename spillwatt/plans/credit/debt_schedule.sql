WITH bonds AS (
  SELECT * REPLACE (regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj, coalesce(volume, 0) AS volume)
  FROM debenture_offers
  QUALIFY coalesce(isin, '') = '' OR offer_id = max(offer_id) OVER (PARTITION BY isin)
),
years AS (
  SELECT
    cnpj, year(maturity)::INT AS maturity_year, count(*) AS bonds,
    sum(volume)::DECIMAL(28, 2) AS volume_due,
    sum(if(lei12431_flag, volume, 0))::DECIMAL(28, 2) AS favoured_volume,
    sum(if(len(guarantees) > 0, volume, 0))::DECIMAL(28, 2) AS secured_volume
  FROM bonds
  WHERE cnpj <> ''
    AND (issue_date IS NULL OR issue_date <= '2026-03-31')
    AND (maturity IS NULL OR maturity > '2026-03-31')
  GROUP BY ALL
)
SELECT
  *,
  (sum(volume_due) OVER (PARTITION BY cnpj ORDER BY maturity_year NULLS LAST))::DECIMAL(28, 2)
    AS cumulative_due
FROM years
