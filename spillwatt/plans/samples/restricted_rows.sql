-- uses: typed_samples
SELECT source, id_ons, din_instante, cod_razaorestricao, dsc_restricao
FROM typed_samples
WHERE is_restricted
