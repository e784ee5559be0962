-- uses: plant_samples
WITH deliveries AS (
  SELECT
    *,
    1 = row_number() OVER (
      PARTITION BY source, id_ons, nom_usina, t ORDER BY file_period DESC, lost_mwh, made_mwh DESC
    ) AS stands
  FROM plant_samples
),
totals AS (
  SELECT
    id_ons, source, month, count(*) FILTER (NOT stands) AS superseded_samples,
    round(sum(if(stands, 0, lost_mwh)), 3)::DOUBLE AS overstated_mwh,
    sum(lost_mwh) FILTER (stands) AS lost, sum(made_mwh) FILTER (stands) AS made
  FROM deliveries
  GROUP BY ALL
)
SELECT
  * EXCLUDE (lost, made),
  round(lost, 3)::DOUBLE AS curtailed_mwh, round(made, 3)::DOUBLE AS gen_observed_mwh,
  round(if(lost + made > 0, lost / (lost + made), NULL)::DECIMAL(30, 13), 4)::DOUBLE
    AS curtailment_rate
FROM totals
