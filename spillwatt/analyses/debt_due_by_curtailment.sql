-- How much principal falls due each year at lightly and at heavily curtailed issuers?
-- Needs the tables that dim_debenture and company_credit store.
SELECT
  year(maturity) AS maturity_year,
  CASE WHEN curtailment_rate_12m > 0.15 THEN 'over 15%'
       WHEN curtailment_rate_12m > 0.05 THEN '5% to 15%'
       WHEN curtailment_rate_12m <= 0.05 THEN 'up to 5%'
       ELSE 'unknown' END AS issuer_curtailment,
  count(*) AS bonds,
  zeroifnull(sum(volume)) AS volume_due,
  zeroifnull(sum(volume) FILTER (WHERE lei12431_flag)) AS favoured_volume
FROM dim_debenture LEFT JOIN mart_company_credit USING (cnpj)
WHERE status = 'outstanding'
GROUP BY ALL
ORDER BY maturity_year NULLS LAST, issuer_curtailment
