-- Filings of identifiable companies, with the tax number reduced to its digits.
SELECT * REPLACE (regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj)
FROM company_filings
WHERE regexp_matches(cnpj, '[0-9]')
