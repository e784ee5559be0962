-- uses: file_rows
SELECT
  file_id,
  cells[list_position(names, 'id_subsistema')] AS id_subsistema,
  cells[list_position(names, 'nom_subsistema')] AS nom_subsistema,
  cells[list_position(names, 'id_estado')] AS id_estado,
  cells[list_position(names, 'nom_estado')] AS nom_estado,
  cells[list_position(names, 'nom_usina')] AS nom_usina,
  cells[list_position(names, 'id_ons')] AS id_ons,
  cells[list_position(names, 'ceg')] AS ceg,
  cells[list_position(names, 'din_instante')] AS din_instante,
  cells[list_position(names, 'val_geracao')] AS val_geracao,
  cells[list_position(names, 'val_geracaoreferencia')] AS val_geracaoreferencia,
  cells[list_position(names, 'val_geracaoreferenciafinal')] AS val_geracaoreferenciafinal,
  cells[list_position(names, 'cod_razaorestricao')] AS cod_razaorestricao,
  cells[list_position(names, 'cod_origemrestricao')] AS cod_origemrestricao,
  cells[list_position(names, 'dsc_restricao')] AS dsc_restricao,
  cells[list_position(names, 'nom_tipousina')] AS nom_tipousina
FROM file_rows
WHERE monthly
