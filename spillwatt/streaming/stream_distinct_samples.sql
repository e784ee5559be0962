-- uses: plant_samples
SELECT DISTINCT
  source, id_ons, nom_usina, t AS sample_time,
  val_geracao, val_geracaoreferencia, val_geracaoreferenciafinal, cod_razaorestricao
FROM plant_samples
