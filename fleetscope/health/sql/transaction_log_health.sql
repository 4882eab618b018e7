SELECT DISTINCT
    hostname, ts, member,
    (
        (100000 * txlog.log_write_time::HUGEINT // nullif(txlog.num_log_write_io, 0)) * 0.00001
    )::DECIMAL(31, 5) AS avg_log_write_ms,
    txlog.cur_commit_disk_log_reads,
    txlog.cur_commit_log_buff_log_reads,
    txlog.cur_commit_total_log_reads
FROM db_samples
WHERE txlog IS NOT NULL
