-- Every file version of a registered dataset with its header's names and what they lack.
SELECT
  *,
  -- The columns that each dataset must have.
  CASE dataset
    WHEN 'ons.generation' THEN ['din_instante', 'id_ons', 'nom_usina', 'val_geracao']
    WHEN 'ons.capacity_factor'
      THEN ['din_instante', 'id_ons', 'ceg', 'val_capacidadeinstalada', 'val_fatorcapacidade']
    ELSE ['id_subsistema', 'nom_subsistema', 'id_estado', 'nom_estado', 'nom_usina', 'id_ons',
      'ceg',
          'din_instante', 'val_geracao', 'val_geracaoreferencia', 'val_geracaoreferenciafinal',
          'cod_razaorestricao']
  END AS required,
  [trim(if(trim(f) LIKE '"%"', replace(trim(f)[2:-2], '""', '"'), f), ' ' || chr(9))
   FOR f IN regexp_extract_all(
     regexp_replace(coalesce(header_line, ''), '^\x{FEFF}', '') || ';', '((?:"[^"]*"|[^;])*);', 1)
  ] AS names,
  [r FOR r IN required IF NOT list_contains(names, r)] AS missing_columns,
  len(missing_columns) = 0 AS valid,
  dataset <> 'ons.capacity_factor' AS monthly
FROM published_files
WHERE dataset IN ('ons.curtailment_wind', 'ons.curtailment_solar', 'ons.generation',
  'ons.capacity_factor')
