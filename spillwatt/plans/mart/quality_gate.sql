-- uses: plant_monthly
WITH counts AS (
  SELECT unnest([
    {name: 'non_empty', what: 'rows', n: count(*)},
    {name: 'rate_in_0_1', what: 'rows out of range',
     n: count(*) FILTER (curtailment_rate NOT BETWEEN 0 AND 1)},
    {name: 'curtailed_non_negative', what: 'negative rows', n: count(*) FILTER (curtailed_mwh < 0)},
    {name: 'id_ons_present', what: 'null ids', n: count(*) - count(nullif(id_ons, ''))},
    {name: 'month_format', what: 'malformed months',
     n: count(*) FILTER (NOT regexp_full_match(month, '\d{4}-\d{2}'))},
    {name: 'source_valid', what: 'invalid sources',
     n: count(*) FILTER (source NOT IN ('wind', 'solar'))}
  ], recursive := true)
  FROM plant_monthly
)
SELECT name, (n > 0) = (name = 'non_empty') AS ok, n || ' ' || what AS detail FROM counts
