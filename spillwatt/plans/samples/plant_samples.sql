-- The curtailment samples that have both a plant and a time.
-- uses: typed_samples
SELECT * FROM typed_samples WHERE id_ons <> '' AND t IS NOT NULL
