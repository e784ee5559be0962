-- How much revenue does curtailment cost each company on a typical, a bad and its worst day?
WITH days AS (
  SELECT cnpj, day, sum(lost * double(ownership_pct) / 100) AS loss
  FROM (SELECT ceg, day, sum(lost_revenue) AS lost FROM mart_plant_losses GROUP BY ceg, day)
  JOIN bridge_plant_owner USING (ceg)
  WHERE day IS NOT NULL
  GROUP BY cnpj, day
),
ranked AS (
  SELECT
    *,
    100 * row_number() OVER (PARTITION BY cnpj ORDER BY loss)
      >= 95 * count(*) OVER (PARTITION BY cnpj) AS in_tail
  FROM days
)
SELECT
  cnpj,
  count(*) AS days,
  sum(loss) AS total_loss,
  avg(loss) AS mean_daily_loss,
  min(loss) FILTER (WHERE in_tail) AS daily_loss_p95,
  max(loss) AS worst_daily_loss
FROM ranked
GROUP BY cnpj
