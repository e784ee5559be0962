-- uses: stage_files
SELECT dataset, file_period, staged_rows FROM stage_files WHERE staged_rows > 0
