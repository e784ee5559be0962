SELECT ceg, * EXCLUDE (ceg), count(*) OVER (PARTITION BY ceg) AS entries
FROM plant_registry
WHERE ceg NOT IN ('', '-')
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY ceg)
