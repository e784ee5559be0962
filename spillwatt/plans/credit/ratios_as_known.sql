-- Financial ratios from all filings (in_hindsight), and from those filed before 2026-04-01.
-- uses: identified_filings
WITH statements AS (
  SELECT
    *, unnest([true, false]) AS in_hindsight,
    (date_trunc('quarter', period_end) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS quarter_end
  FROM identified_filings
  WHERE doc_type IN ('ITR', 'DFP') AND period_end IS NOT NULL
),
quarters AS (
  FROM statements
  WHERE in_hindsight OR filed_at < '2026-04-01'
  QUALIFY 1 = row_number() OVER (
    PARTITION BY in_hindsight, cnpj, quarter_end ORDER BY filed_at DESC, filing_id DESC)
),
years AS (
  SELECT
    in_hindsight, cnpj, q.quarter_end, q.filing_id, q.figures.debt AS debt,
    if(count(e.figures.revenue) = 4, sum(e.figures.revenue), NULL)::DECIMAL(28, 2) AS revenue_12m,
    if(count(e.figures.ebitda) = 4, sum(e.figures.ebitda), NULL)::DECIMAL(28, 2) AS ebitda_12m,
    if(count(e.figures.interest) = 4, sum(e.figures.interest), NULL)::DECIMAL(28, 2) AS interest_12m
  FROM quarters q JOIN quarters e USING (in_hindsight, cnpj)
  WHERE date_diff('month', e.quarter_end, q.quarter_end) BETWEEN 0 AND 9
  GROUP BY ALL
)
SELECT
  *,
  if(ebitda_12m > 0, debt / ebitda_12m, NULL) AS leverage,
  if(interest_12m > 0, ebitda_12m / interest_12m, NULL) AS coverage
FROM years
