-- uses: reason_breakdown
SELECT
  coalesce(nom_subsistema, '?') AS region,
  coalesce(nom_estado, '?') || ' (' || coalesce(id_estado, '?') || ')' AS state,
  label AS reason,
  count(*) AS restricted_samples
FROM typed_samples JOIN reason_breakdown ON code = cod_razaorestricao
GROUP BY ALL
