-- uses: stake_declarations, identified_filings
WITH filed AS (
  SELECT
    cnpj, arg_max(razao_social, (filed_at, filing_id)) AS name,
    arg_max(cvm_code, (filed_at, filing_id)) AS cvm_code,
    arg_max(sector, (filed_at, filing_id)) AS sector
  FROM identified_filings
  GROUP BY cnpj
),
owning AS (SELECT cnpj, arg_max(razao_social, stake_id) AS name
  FROM stake_declarations GROUP BY cnpj)
SELECT
  cnpj, coalesce(filed.name, owning.name) AS razao_social, cvm_code, sector,
  owning.cnpj IS NOT NULL AS in_owners, filed.cnpj IS NOT NULL AS in_filings
FROM filed FULL JOIN owning USING (cnpj)
