-- What curtailment and generation samples have in common.
-- uses: typed_samples, typed_generation
SELECT source, file_period, id_ons, t, month, read_mw FROM typed_samples
UNION ALL
SELECT 'generation', file_period, id_ons, t, month, read_mw FROM typed_generation
