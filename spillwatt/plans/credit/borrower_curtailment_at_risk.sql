-- uses: typed_samples, plant_weights, debt_schedule
WITH reasons AS (
  SELECT cnpj, w.ceg, ownership_pct, weight, cod_razaorestricao AS reason, sum(lost_mwh) AS mwh
  FROM typed_samples JOIN plant_weights w USING (source, id_ons)
  WHERE is_restricted AND cnpj IN (SELECT cnpj FROM debt_schedule)
  GROUP BY ALL
),
holdings AS (
  SELECT
    cnpj, ceg, ownership_pct, sum(mwh * weight) AS curtailed_mwh,
    first(reason ORDER BY round(mwh, 4) DESC, reason) AS main_reason
  FROM reasons
  GROUP BY ALL
)
SELECT
  cnpj, ceg, ownership_pct, curtailed_mwh,
  curtailed_mwh / nullif(sum(curtailed_mwh) OVER (PARTITION BY cnpj), 0) AS borrower_share,
  main_reason
FROM holdings
