-- uses: manifest_latest
SELECT source, period, sha256, "rows", round(bytes * 0.000001, 1)::DOUBLE AS mb, fetched_at
FROM manifest_latest
ORDER BY source, period
