SELECT DISTINCT
    hostname, ts, member, hex(executable_id) AS executable_hex,
    total_sorts + total_hash_joins + total_hash_grpbys + total_col_vector_consumers AS sort_ops,
    sort_overflows + hash_join_overflows + hash_grpby_overflows AS overflows,
    post_threshold_sorts + post_threshold_hash_joins + post_threshold_hash_grpbys
        + post_threshold_col_vector_consumers AS throttled_ops,
    sort_shrheap_top, sort_consumer_shrheap_top, active_sort_consumers_top, num_executions,
    left(stmt_text, 255) AS stmt_text
FROM stmt_samples
