-- One price per series, region and time.
-- uses: series_readings
SELECT series_name, id_subsistema, t, sum(reading * n) / sum(n) AS price
FROM series_readings GROUP BY ALL
