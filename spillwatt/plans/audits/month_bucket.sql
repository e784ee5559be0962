-- uses: every_sample
SELECT source, file_period, month, count(*) AS samples,
  coalesce(month = file_period, false) AS in_period
FROM every_sample
GROUP BY source, file_period, month
