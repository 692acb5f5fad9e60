SELECT table_name, seq, id, if(seq > r.first_seq, 'duplicate_id', flaw) AS reason, nullif(r.first_seq, seq) AS first_seq
FROM raw_activity r
WHERE reason IS NOT NULL
