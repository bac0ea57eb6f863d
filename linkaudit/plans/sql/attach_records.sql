-- uses: local_records_collapsed
SELECT d.seq, d.source_id, d.target_id, kind, subfields, r.seq AS record_seq, record_set,
       f100a, f100b, f100c, f100d, f110a, f110b, f110g,
       f111a, f111c, f111d, f111n, f411a, f411c, f411d, f411n
FROM decisions d
LEFT JOIN local_records_collapsed l ON l.source_id = d.source_id
LEFT JOIN (SELECT * FROM registry_records
           QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY seq) = 1) r
    ON r.target_id = d.target_id
WHERE decision = 'auto' AND target_repo = 'registry'
