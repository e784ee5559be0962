-- uses: typed_generation
SELECT
  subsystem, month, technology, mwh::DOUBLE AS generation_mwh, plants,
  if(sum(mwh) OVER region_month > 0, mwh / sum(mwh) OVER region_month, NULL) AS share
FROM (
  SELECT
    coalesce(id_subsistema, '?') AS subsystem, month, coalesce(nom_tipousina, '?') AS technology,
    round(coalesce(sum(read_mw), 0), 3) AS mwh,
    count(DISTINCT id_ons) FILTER (id_ons <> '') AS plants
  FROM typed_generation
  WHERE t IS NOT NULL
  GROUP BY ALL
)
WINDOW region_month AS (PARTITION BY subsystem, month)
