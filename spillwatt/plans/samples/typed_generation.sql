-- Hourly generation with its time t and its power as an exact decimal, null if unreadable.
SELECT
  *,
  TRY_CAST(trim(din_instante) AS TIMESTAMP) AS t,
  strftime(t, '%Y-%m') AS month,
  TRY_CAST(TRY_CAST(val_geracao AS DOUBLE) AS DECIMAL(24, 9)) AS read_mw
FROM generation_hourly
