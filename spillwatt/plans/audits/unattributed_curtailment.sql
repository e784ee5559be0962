-- uses: typed_samples
SELECT
  source, month, count(*) AS restricted_samples,
  count(*) - count(nullif(id_ons, '')) AS unattributed_samples,
  sum(if(id_ons <> '', lost_mwh, 0))::DOUBLE AS attributed_mwh,
  sum(if(id_ons <> '', 0, lost_mwh))::DOUBLE AS unattributed_mwh,
  unattributed_mwh / nullif(sum(lost_mwh), 0) AS unattributed_share
FROM typed_samples
WHERE is_restricted
GROUP BY source, month
