-- uses: ratios_as_known
SELECT * EXCLUDE (in_hindsight) FROM ratios_as_known WHERE in_hindsight
