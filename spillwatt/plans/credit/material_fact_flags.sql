-- uses: identified_filings
WITH facts AS (
  SELECT *, lower(regexp_replace(coalesce(subject, ''), '[[:space:]]+', ' ', 'g')) AS said
  FROM identified_filings
  WHERE doc_type = 'IPE'
)
SELECT
  cnpj, strftime(filed_at, '%Y-%m') AS month, count(*) AS facts,
  count(*) FILTER (regexp_matches(said, 'waiver|vencimento antecipado|inadimpl')) AS flagged_facts,
  bool_or(contains(said, 'waiver')) AS waiver,
  bool_or(contains(said, 'vencimento antecipado')) AS acceleration,
  bool_or(contains(said, 'inadimpl')) AS defaulted
FROM facts
GROUP BY ALL
