-- Which borrowers show warning signs? Needs the table that company_credit stores.
WITH signs AS (
  SELECT
    cnpj, razao_social, bond_debt, curtailment_rate_12m, leverage, coverage,
    array_compact(array(
      if(curtailment_rate_12m > 0.15, 'curtailment', NULL),
      if(round(leverage, 2) > 3.5, 'leverage', NULL),
      if(round(coverage, 2) < 1.2, 'coverage', NULL),
      if(flagged_facts_12m > 0, 'credit event', NULL)
    )) AS warnings
  FROM mart_company_credit
  WHERE bond_debt > 0
)
SELECT * FROM signs WHERE size(warnings) > 0 ORDER BY size(warnings) DESC, bond_debt DESC, cnpj
