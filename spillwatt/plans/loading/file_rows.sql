-- The well-formed lines of valid files; cells[n] is the value under names[n].
-- uses: file_headers
SELECT
  file_id, dataset, file_period, monthly, names,
  [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
   FOR f IN regexp_extract_all(line_text || ';', '((?:"[^"]*"|[^;])*);', 1)] AS cells
FROM published_lines JOIN file_headers USING (file_id)
WHERE valid AND len(cells) = len(names)
