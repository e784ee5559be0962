-- uses: plant_samples
SELECT
  source, id_ons, nom_usina, t AS sample_time, count(*) AS copies,
  count(DISTINCT [val_geracao, val_geracaoreferencia, val_geracaoreferenciafinal,
    cod_razaorestricao])
    AS variants,
  round(sum(lost_mwh) - max(lost_mwh), 4)::DOUBLE AS excess_mwh
FROM plant_samples
GROUP BY ALL
HAVING count(*) > 1
