SELECT DISTINCT
    hostname, ts, member, hex(executable_id) AS executable_hex, insert_timestamp, stmt_text
FROM stmt_samples
WHERE insert_timestamp BETWEEN ts - INTERVAL 60 MINUTE AND ts
