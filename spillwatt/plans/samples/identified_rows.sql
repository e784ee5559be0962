-- uses: union_sources
SELECT source, id_ons, din_instante, file_period FROM union_sources WHERE length(id_ons) > 0
