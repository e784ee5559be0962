-- uses: priced_samples
SELECT
  id_ons, source, month, count(*) AS samples, count(*) - count(price) AS unpriced_samples,
  coalesce(sum(made_mwh * price), 0) AS revenue, coalesce(sum(lost_mwh * price), 0) AS lost_revenue
FROM priced_samples
GROUP BY ALL
