SELECT
  line_no, j ->> 'source' AS source, j ->> 'period' AS period, j ->> 'url' AS url,
  j ->> 'sha256' AS sha256, (j ->> 'bytes')::BIGINT AS bytes, (j ->> 'rows')::BIGINT AS "rows",
  j ->> 'status' AS status, j ->> 'fetched_at' AS fetched_at
FROM (SELECT line_no, line_text::JSON AS j FROM manifest_log WHERE regexp_matches(line_text, '\S'))
