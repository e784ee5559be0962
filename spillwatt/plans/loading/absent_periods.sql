-- uses: expected_files
SELECT * FROM expected_files ANTI JOIN published_files USING (dataset, file_period)
