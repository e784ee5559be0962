-- uses: typed_samples, series_prices
SELECT
  source, cod_razaorestricao AS reason,
  CASE WHEN price > 300 THEN 'over 300' WHEN price > 100 THEN 'up to 300'
       WHEN price > 0 THEN 'up to 100' WHEN price <= 0 THEN 'up to 0' ELSE 'unpriced' END AS band,
  count(*) AS restricted_samples, sum(lost_mwh)::DOUBLE AS curtailed_mwh,
  sum(lost_mwh * price) AS lost_revenue
FROM typed_samples LEFT JOIN (FROM series_prices WHERE series_name = 'cmo') USING (id_subsistema, t)
WHERE is_restricted AND t IS NOT NULL
GROUP BY ALL
