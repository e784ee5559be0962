-- uses: plain_names
WITH compared AS (
  SELECT
    source, id_ons, ceg, ceg IN (SELECT ceg FROM dim_plant) AS known,
    (SELECT list(r.ceg)
      FROM plain_names r WHERE r.source IS NULL AND r.uf = p.uf AND r.plain = p.plain)
      AS namesakes
  FROM plain_names p
  WHERE source IS NOT NULL
)
SELECT
  source, id_ons,
  CASE WHEN known THEN 'ceg' WHEN len(namesakes) = 1 THEN 'name'
       WHEN len(namesakes) > 1 THEN 'ambiguous' ELSE 'none' END AS method,
  CASE method WHEN 'ceg' THEN ceg WHEN 'name' THEN namesakes[1] END AS registry_ceg
FROM compared
