-- uses: typed_generation, series_prices
WITH priced AS (
  SELECT id_ons, month, coalesce(read_mw, 0) AS mwh,
    if(g.t <= q.t + INTERVAL 3 HOUR, price, NULL) AS price
  FROM typed_generation g
  ASOF LEFT JOIN (FROM series_prices WHERE series_name = 'pld') q
    ON g.id_subsistema = q.id_subsistema AND g.t >= q.t
  WHERE id_ons <> '' AND g.t IS NOT NULL
)
SELECT
  id_ons, month, count(*) AS samples, count(*) - count(price) AS unpriced_samples,
  round(sum(if(price IS NULL, 0, mwh)), 3)::DOUBLE AS priced_mwh,
  coalesce(sum(mwh * price), 0) AS revenue,
  if(priced_mwh > 0, revenue / priced_mwh, NULL) AS capture_price
FROM priced
GROUP BY id_ons, month
