-- Passes the least id along shared codes until nothing changes.
-- uses: union_sources
WITH RECURSIVE codes AS (
  SELECT DISTINCT id_ons, if(ceg IN ('', '-'), NULL, ceg) AS ceg
  FROM (SELECT id_ons, ceg FROM union_sources UNION SELECT id_ons, ceg FROM generation_hourly)
  WHERE id_ons <> ''
),
links AS (SELECT DISTINCT x.id_ons AS a, y.id_ons AS b FROM codes x JOIN codes y USING (ceg)),
reached(id_ons, origin) AS (
  SELECT id_ons, id_ons FROM codes
  UNION
  SELECT b, origin FROM reached JOIN links ON a = id_ons WHERE origin < b
),
members AS (SELECT id_ons, min(origin) AS group_id FROM reached GROUP BY id_ons)
SELECT *
FROM members JOIN (
  SELECT group_id, count(DISTINCT id_ons) AS group_ids, count(DISTINCT ceg) AS group_codes
  FROM members JOIN codes USING (id_ons)
  GROUP BY group_id
) USING (group_id)
