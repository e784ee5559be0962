-- uses: exact_plant_months, plant_revenue_monthly, plant_weights
SELECT
  cnpj, month, count(DISTINCT w.ceg) AS plants,
  sum(lost * weight) AS curtailed_mwh, sum(made * weight) AS gen_observed_mwh,
  sum(revenue * weight) AS revenue, sum(lost_revenue * weight) AS lost_revenue,
  if(sum((lost + made) * weight) > 0, curtailed_mwh / sum((lost + made) * weight), NULL)
    AS curtailment_rate
FROM exact_plant_months
JOIN plant_revenue_monthly USING (id_ons, source, month)
JOIN plant_weights w USING (id_ons, source)
GROUP BY cnpj, month
