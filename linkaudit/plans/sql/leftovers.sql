-- uses: trusted_rows
SELECT provider, seq AS truth_seq, source_id, target_id AS provider_target,
       if(source_id IS NULL, 'no_source_id', 'not_reported') AS reason
FROM trusted_rows ANTI JOIN decisions USING (source_id) ANTI JOIN undecided USING (source_id)
WHERE is_link
