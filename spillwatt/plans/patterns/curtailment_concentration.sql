-- uses: exact_plant_months
SELECT
  row_number() OVER worst_first AS position, id_ons, source, mwh::DOUBLE AS curtailed_mwh,
  mwh / nullif(sum(mwh) OVER (), 0) AS share,
  sum(mwh) OVER worst_first / nullif(sum(mwh) OVER (), 0) AS cumulative_share
FROM (SELECT id_ons, source, sum(lost) AS mwh FROM exact_plant_months GROUP BY ALL)
WINDOW worst_first AS (ORDER BY mwh DESC, id_ons, source)
