-- Generation per plant id and month as an exact three-place decimal.
-- uses: typed_generation
SELECT id_ons, month, round(coalesce(sum(read_mw), 0), 3) AS metered
FROM typed_generation
GROUP BY ALL
