-- uses: file_versions
SELECT
  file_period,
  cells[list_position(names, 'din_instante')] AS din_instante,
  cells[list_position(names, 'id_ons')] AS id_ons,
  cells[list_position(names, 'ceg')] AS ceg,
  cells[list_position(names, 'val_capacidadeinstalada')] AS val_capacidadeinstalada,
  cells[list_position(names, 'val_fatorcapacidade')] AS val_fatorcapacidade
FROM file_rows
WHERE NOT monthly AND file_period IN ('2025', '2026')
  AND file_id IN (SELECT file_id FROM file_versions WHERE is_last)
