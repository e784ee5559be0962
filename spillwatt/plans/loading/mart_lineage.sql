-- uses: staged_readings, refresh_incremental
SELECT
  m.id_ons, m.source, m.month, dataset, file_period, url, sha256, count(*) AS samples,
  sum(if(dataset = 'ons.generation', made, lost))::DOUBLE AS energy_mwh, stale
FROM refresh_incremental m JOIN staged_readings r USING (id_ons)
WHERE run_no = 2 AND if(dataset = 'ons.generation', m.month = r.month,
                        m.source = r.source AND m.month IS NOT DISTINCT FROM r.month)
GROUP BY ALL
