-- Every instant is worked out afresh from all that was filed until then.
WITH statements AS (
  SELECT
    regexp_replace(cnpj, '[^0-9]', '', 'g') AS company, filed_at, filing_id, figures,
    last_day(date_trunc('quarter', period_end) + INTERVAL 2 MONTH) AS quarter_end
  FROM company_filings
  WHERE doc_type IN ('ITR', 'DFP') AND period_end IS NOT NULL AND company <> ''
),
known AS (
  FROM (SELECT DISTINCT company AS cnpj, filed_at AS alert_at FROM statements)
  JOIN statements ON company = cnpj AND filed_at <= alert_at
  QUALIFY row_number() OVER (
    PARTITION BY cnpj, alert_at, quarter_end ORDER BY filed_at DESC, filing_id DESC) = 1
),
years AS (
  SELECT
    cnpj, alert_at, quarter_end, figures.debt, sum(figures.ebitda) OVER four AS ebitda,
    sum(figures.interest) OVER four AS interest,
    count(figures.ebitda) OVER four + count(figures.interest) OVER four = 8
      AND figures.debt IS NOT NULL AS whole
  FROM known
  WINDOW four AS (
    PARTITION BY cnpj, alert_at ORDER BY year(quarter_end) * 4 + quarter(quarter_end)
    RANGE 3 PRECEDING)
),
judged AS (
  SELECT
    *,
    CASE WHEN NOT whole THEN 'unknown'
         WHEN debt > 3.5 * ebitda OR ebitda < 1.2 * interest THEN 'breach' ELSE 'ok' END AS status
  FROM years
  QUALIFY row_number() OVER (PARTITION BY cnpj, alert_at ORDER BY whole DESC, quarter_end DESC) = 1
)
SELECT
  cnpj, alert_at,
  lag(status, 1, 'unknown') OVER (PARTITION BY cnpj ORDER BY alert_at) AS previous_status, status,
  if(whole, quarter_end, NULL) AS quarter_end,
  if(whole AND ebitda > 0, debt / ebitda, NULL) AS leverage,
  if(whole AND interest > 0, ebitda / interest, NULL) AS coverage
FROM judged
QUALIFY status <> previous_status
