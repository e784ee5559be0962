-- uses: exact_generation_months
SELECT id_ons, month, metered::DOUBLE AS generation_mwh FROM exact_generation_months
