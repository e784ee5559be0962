-- The files of the twelve months ending 2026-03.
SELECT DISTINCT
  dataset, left(strftime(first_day, '%Y-%m'), length(pattern)) AS file_period,
  prefix || '_' || replace(file_period, '-', '_') || '.csv' AS file_name
FROM (
  SELECT *, unnest(generate_series(DATE '2025-04-01', DATE '2026-03-01', INTERVAL 1 MONTH))
    AS first_day
  -- The operator's datasets with their file prefixes and period formats.
  FROM (VALUES ('ons.curtailment_wind', 'RESTRICAO_COFF_EOLICA', 'YYYY-MM'),
               ('ons.curtailment_solar', 'RESTRICAO_COFF_FOTOVOLTAICA', 'YYYY-MM'),
               ('ons.generation', 'GERACAO_USINA-2', 'YYYY-MM'),
               ('ons.capacity_factor', 'FATOR_CAPACIDADE', 'YYYY')) d(dataset, prefix, pattern)
)
