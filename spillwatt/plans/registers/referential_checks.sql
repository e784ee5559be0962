-- uses: dim_plant, dim_company
WITH codes AS (
  SELECT 'curtailment_wind' AS table_name, ceg FROM curtailment_wind
  UNION ALL SELECT 'curtailment_solar', ceg FROM curtailment_solar
  UNION ALL SELECT 'generation_hourly', ceg FROM generation_hourly
  UNION ALL SELECT 'availability_hourly', ceg FROM availability_hourly
  UNION ALL SELECT 'plant_owners', ceg FROM plant_owners
),
issuers AS (SELECT regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj FROM debenture_offers)
SELECT table_name, if(ceg IN ('', '-'), NULL, ceg) AS orphan, count(*) AS row_count
FROM codes ANTI JOIN dim_plant USING (ceg)
GROUP BY ALL
UNION ALL
SELECT 'debenture_offers', nullif(cnpj, ''), count(*)
FROM issuers ANTI JOIN dim_company USING (cnpj)
GROUP BY ALL
