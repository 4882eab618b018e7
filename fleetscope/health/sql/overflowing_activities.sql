WITH listed AS (
    SELECT hostname, ts, member, unnest(activities, recursive := true)
    FROM (SELECT DISTINCT hostname, ts, member, activities FROM db_samples)
)
SELECT
    hostname, ts, member, application_handle, activity_type, left(stmt_text, 100) AS stmt_text,
    total_sorts, sort_overflows, sort_heap_allocated, sort_heap_top, sort_shrheap_allocated,
    sort_shrheap_top, sort_consumer_heap_top, sort_consumer_shrheap_top, active_sorts,
    active_sorts_top, active_sort_consumers, active_sort_consumers_top
FROM listed
WHERE sort_overflows > 0
