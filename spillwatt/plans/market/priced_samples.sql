-- Plant samples with their region's marginal cost, null if there is none.
-- uses: plant_samples, series_prices
SELECT *
FROM plant_samples LEFT JOIN (FROM series_prices WHERE series_name = 'cmo') USING (id_subsistema, t)
