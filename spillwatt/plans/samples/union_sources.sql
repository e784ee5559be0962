-- Wind and solar samples, stacked by column name.
SELECT 'wind' AS source, * FROM curtailment_wind
UNION ALL BY NAME
SELECT 'solar' AS source, * FROM curtailment_solar
