SELECT
    txlog.cur_commit_total_log_reads, txlog.cur_commit_disk_log_reads,
    txlog.cur_commit_log_buff_log_reads, txlog.log_hadr_waits_total, txlog.log_hadr_wait_time,
    txlog.log_write_time // (txlog.num_log_write_io + 1) AS avg_log_write_time,
    ts::DATE AS dt, strftime(ts, '%H:%M:%S') AS tm, ts, left(hostname, 12) AS hostname
FROM (SELECT DISTINCT hostname, ts, member, txlog FROM db_samples)
WHERE txlog IS NOT NULL
