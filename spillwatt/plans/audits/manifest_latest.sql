-- uses: manifest_scan
SELECT source, period, * EXCLUDE (source, period)
FROM manifest_scan
QUALIFY line_no = max(line_no) OVER (PARTITION BY source, period)
