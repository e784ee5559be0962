-- uses: quality_gate
SELECT * FROM quality_gate WHERE name = 'curtailed_non_negative'
