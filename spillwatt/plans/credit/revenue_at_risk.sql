-- uses: priced_samples, plant_weights
SELECT
  cnpj, count(*) AS days, sum(loss) AS total_loss, avg(loss) AS mean_daily_loss,
  list(loss ORDER BY loss)[(95 * count(*) + 99) // 100] AS daily_loss_p95,
  max(loss) AS worst_daily_loss
FROM (
  SELECT cnpj, t::DATE AS day, sum(lost_mwh * coalesce(price, 0) * weight) AS loss
  FROM priced_samples JOIN plant_weights USING (source, id_ons)
  GROUP BY ALL
)
GROUP BY cnpj
