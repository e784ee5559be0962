-- Each company's operating figures over the months 2025-04 to 2026-03.
-- uses: company_monthly
SELECT cnpj, sum(curtailed_mwh) AS lost, sum(gen_observed_mwh) AS made,
  sum(lost_revenue) AS lost_revenue
FROM company_monthly
WHERE month BETWEEN '2025-04' AND '2026-03'
GROUP BY cnpj
