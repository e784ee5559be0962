-- uses: dim_plant, dim_company, plant_owner_bridge, curtailed_energy, financial_ratios
-- uses: material_fact_flags, plant_monthly_extended, company_monthly, company_credit, series_facts
WITH hourly AS (
  SELECT 'fact_generation_h' AS table_name, id_ons, din_instante, val_geracao AS v
  FROM generation_hourly
  UNION ALL
  SELECT 'fact_availability_h', id_ons, din_instante, val_dispoperacional FROM availability_hourly
),
amounts AS (
  SELECT table_name, reading AS amount FROM series_facts
  UNION ALL SELECT 'dim_plant', capacity_mw FROM dim_plant
  UNION ALL SELECT 'dim_company', NULL FROM dim_company
  UNION ALL SELECT 'bridge_plant_owner', ownership_pct FROM plant_owner_bridge
  UNION ALL SELECT 'fact_curtailment_hh', curtailed_mwh FROM curtailed_energy
  UNION ALL SELECT 'fact_financials', debt FROM financial_ratios
  UNION ALL SELECT 'fact_material_facts', flagged_facts FROM material_fact_flags
  UNION ALL SELECT 'mart_plant_monthly', lost_revenue FROM plant_monthly_extended
  UNION ALL SELECT 'mart_company_monthly', lost_revenue FROM company_monthly
  UNION ALL SELECT 'mart_company_credit', bond_debt FROM company_credit
  UNION ALL
  SELECT table_name, if(isfinite(TRY_CAST(v AS DOUBLE)), TRY_CAST(v AS DOUBLE), NULL)
  FROM hourly
  WHERE id_ons <> '' AND TRY_CAST(trim(din_instante) AS TIMESTAMP) IS NOT NULL
)
SELECT table_name, count(amounts.table_name) AS row_count, sum(amount) AS control_total
FROM unnest([
  'dim_plant', 'dim_company', 'bridge_plant_owner', 'fact_curtailment_hh', 'fact_generation_h',
  'fact_availability_h', 'fact_cmo_hh', 'fact_pld', 'fact_load_d', 'fact_ear_d', 'fact_ena_d',
  'fact_interchange_h', 'fact_financials', 'fact_material_facts', 'mart_plant_monthly',
  'mart_company_monthly', 'mart_company_credit']) built(table_name)
LEFT JOIN amounts USING (table_name)
GROUP BY table_name
