-- uses: plant_samples
WITH marked AS (
  SELECT *, t > lag(t) OVER (PARTITION BY source, id_ons ORDER BY t) + INTERVAL 30 MINUTE
    AS after_break
  FROM plant_samples
  WHERE is_restricted
),
numbered AS (
  SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY source, id_ons ORDER BY t) AS episode
  FROM marked
)
SELECT
  source, id_ons, min(t) AS started_at, max(t) + INTERVAL 30 MINUTE AS ended_at,
  count(DISTINCT t) AS slots, sum(lost_mwh)::DOUBLE AS curtailed_mwh,
  list_sort(list(DISTINCT cod_razaorestricao)) AS reasons
FROM numbered
GROUP BY source, id_ons, episode
