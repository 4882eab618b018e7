SELECT DISTINCT
    hostname, ts, member,
    (100 * sort_overflows::HUGEINT // nullif(total_sorts, 0))::BIGINT AS overflow_pct,
    total_section_sort_time - total_section_sort_proc_time AS sort_io_time,
    total_sorts + total_hash_joins + total_hash_grpbys AS spill_operations,
    sort_overflows + hash_join_overflows + hash_grpby_overflows AS spills,
    (100 * spills::HUGEINT // nullif(spill_operations, 0))::BIGINT AS spill_pct,
    coalesce(sort_overflows > 0, false) AS under_pressure,
    total_sorts, sort_overflows, total_section_sorts, active_sorts, active_hash_joins,
    active_sorts_top, active_sort_consumers_top, sort_consumer_heap_top,
    sort_consumer_shrheap_top, sort_heap_allocated, sort_heap_top, sort_shrheap_allocated,
    sort_shrheap_top
FROM db_samples
