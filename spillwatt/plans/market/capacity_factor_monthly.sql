-- uses: typed_generation, dim_plant
SELECT
  ceg, month, mwh::DOUBLE AS generation_mwh, reported_hours, capacity_mw,
  if(capacity_mw > 0, mwh / (capacity_mw * reported_hours), NULL) AS capacity_factor,
  if(capacity_mw > 0, mwh BETWEEN 0 AND capacity_mw * reported_hours, NULL) AS in_range
FROM (
  SELECT ceg, month, round(sum(read_mw), 3) AS mwh, count(DISTINCT t) AS reported_hours
  FROM typed_generation
  WHERE t IS NOT NULL AND read_mw IS NOT NULL
  GROUP BY ALL
) JOIN dim_plant USING (ceg)
