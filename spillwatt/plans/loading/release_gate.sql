-- A mart built from samples can only be empty or have a rate out of range.
-- uses: staged_readings, dim_plant
WITH named AS (
  SELECT *, nullif(trim(regexp_replace(
    translate(lower(plant_name), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'), '[^a-z0-9]+', ' ', 'g')), '') AS plain
  FROM (
    SELECT run_no, dataset, id_ons, max(ceg) AS ceg, max(nom_usina) AS plant_name,
      max(id_estado) AS uf
    FROM staged_readings
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT ceg, plant_name, uf FROM dim_plant
  )
),
resolved AS (
  SELECT run_no, dataset, id_ons, true AS found
  FROM named p
  WHERE ceg IN (SELECT ceg FROM dim_plant)
    OR (SELECT count(*) FROM named r WHERE r.run_no IS NULL AND (r.uf = p.uf AND r.plain = p.plain)) = 1
),
periods AS (
  SELECT
    run_no, dataset, file_period, count(source) AS row_count,
    count(source) - count(id_ons) AS missing_ids, count(source) - count(month) AS bad_times,
    count(source) - count(mw[1]) AS bad_numbers, count(id_ons) - count(found) AS unresolved_rows
  FROM staged_by_run
  LEFT JOIN staged_readings USING (run_no, dataset, file_period)
  LEFT JOIN resolved USING (run_no, dataset, id_ons)
  GROUP BY ALL
),
judged AS (
  SELECT *, [c FOR c IN [
    if(20 * greatest(missing_ids, bad_times, bad_numbers) > row_count, 'nulls', NULL),
    if(4 * unresolved_rows > row_count, 'referential', NULL),
    if(row_count = 0 OR 2 * row_count < mean_rows, 'row_floor', NULL)] IF c IS NOT NULL]
    AS failed_checks
  FROM (SELECT *, avg(row_count) OVER (PARTITION BY run_no, dataset) AS mean_rows FROM periods)
),
passed AS (
  SELECT run_no AS made_in, count(*) AS live_rows, sum(round(lost, 3))::DOUBLE AS live_curtailed_mwh
  FROM (
    SELECT run_no, sum(lost) AS lost, sum(lost + made) AS possible
    FROM staged_readings
    WHERE dataset <> 'ons.generation' AND id_ons IS NOT NULL
    GROUP BY run_no, id_ons, source, month
  )
  WHERE run_no NOT IN (SELECT run_no FROM judged WHERE len(failed_checks) > 0)
  GROUP BY run_no
  HAVING NOT bool_or(possible > 0 AND lost * 100000 >= possible * 100005)
)
SELECT
  judged.* EXCLUDE (mean_rows), coalesce(made_in = run_no, false) AS published, live_rows,
  live_curtailed_mwh
FROM judged ASOF LEFT JOIN passed ON run_no >= made_in
