-- uses: typed_samples
SELECT
  source, id_ons, din_instante,
  cod_razaorestricao AS reason, cod_origemrestricao AS origin, lost_mwh::DOUBLE AS curtailed_mwh
FROM typed_samples
WHERE is_restricted
