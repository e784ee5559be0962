-- uses: plant_samples
WITH months AS (
  SELECT source, id_ons, month, max(nom_usina) AS plant_name, max(ceg) AS ceg, max(id_estado) AS uf
  FROM plant_samples
  GROUP BY source, id_ons, month
),
starts AS (
  FROM months
  QUALIFY [plant_name, ceg, uf]
    IS DISTINCT FROM lag([plant_name, ceg, uf]) OVER (PARTITION BY source, id_ons ORDER BY month)
)
SELECT
  source, id_ons, (row_number() OVER history)::INT AS version_no, plant_name, ceg, uf,
  month AS valid_from, lead(month) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY source, id_ons ORDER BY month)
