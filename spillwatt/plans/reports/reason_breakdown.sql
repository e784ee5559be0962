-- uses: typed_samples
WITH reasons AS (
  SELECT
    cod_razaorestricao AS code, sum(lost_mwh) AS mwh,
    round(sum(if(source = 'wind', lost_mwh, 0)) * 0.001, 1) AS wind_gwh,
    round(sum(if(source = 'solar', lost_mwh, 0)) * 0.001, 1) AS solar_gwh
  FROM typed_samples
  WHERE is_restricted
  GROUP BY code
)
SELECT
  (row_number() OVER (ORDER BY mwh DESC, code))::INT AS position, code,
  -- The display names of the operator's restriction reasons.
  CASE code WHEN 'ENE' THEN 'Energético (sobreoferta)' WHEN 'CNF' THEN 'Confiabilidade'
            WHEN 'REL' THEN 'Indisp. externa (rede)' WHEN 'PAR' THEN 'Contrato de conexão'
            ELSE code END AS label,
  wind_gwh::DOUBLE AS wind, solar_gwh::DOUBLE AS solar, (wind_gwh + solar_gwh)::DOUBLE AS total
FROM reasons
