-- Per-interval disk deltas of remote servers, with server identity.
WITH parsed AS (
    SELECT e.line_id, e.site_id, e.polled_at, s.store_time_zone AS zone,
           CASE WHEN json_valid(e.line) THEN json_extract_string(e.line, '$.metric.__name__') END AS name,
           CASE WHEN json_valid(e.line) THEN CAST(json_extract(e.line, '$.metric') AS MAP(VARCHAR, VARCHAR)) END AS metric,
           CASE WHEN json_valid(e.line) THEN CAST(json_extract(e.line, '$.values') AS DOUBLE[]) END AS vals,
           CASE WHEN json_valid(e.line) THEN CAST(json_extract(e.line, '$.timestamps') AS BIGINT[]) END AS tss
    FROM export_lines e LEFT JOIN sites s ON s.site_id = e.site_id
    WHERE trim(e.line) <> ''
), samples AS (
    SELECT line_id, site_id, polled_at, name AS measurement, metric, zone, i AS pos,
           vals[i + 1] AS value, tss[i + 1] AS raw_ms
    FROM (SELECT *, unnest(range(len(tss))) AS i FROM parsed WHERE name IN ('node_disk_read_bytes_total', 'node_disk_written_bytes_total', 'node_disk_reads_completed_total', 'node_disk_writes_completed_total') AND len(vals) = len(tss))
), timed AS (
    SELECT *, CASE WHEN zone IS NULL OR zone = 'UTC' THEN raw_ms * 1000000
                   ELSE epoch_ns(timezone(zone, make_timestamp(raw_ms * 1000))) END AS ts_ns,
           list_sort(map_entries(metric)) AS series, metric['instance'] AS instance, metric['device'] AS device
    FROM samples
), current_map AS (
    SELECT site_id, body FROM server_maps
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY published_at DESC, map_id DESC) = 1
), servers AS (
    SELECT site_id, k AS map_instance, json_extract_string(body, '$."' || k || '"') AS map_server
    FROM (SELECT site_id, body, unnest(json_keys(body)) AS k FROM current_map)
), deduped AS (
    SELECT * FROM timed WHERE TRUE
    QUALIFY row_number() OVER (PARTITION BY measurement, series, ts_ns ORDER BY polled_at DESC, line_id DESC, pos) = 1
), linked AS (
    SELECT *, lag(ts_ns) OVER w AS prev_ts_ns, lag(value) OVER w AS prev_value
    FROM deduped WINDOW w AS (PARTITION BY measurement, instance, device ORDER BY ts_ns, series)
)
SELECT l.instance, l.device, coalesce(m.map_server, 'unknown_server') AS server_id,
       CASE l.measurement WHEN 'node_disk_read_bytes_total' THEN 'io_bytes_read' WHEN 'node_disk_written_bytes_total' THEN 'io_bytes_written' WHEN 'node_disk_reads_completed_total' THEN 'io_reads' WHEN 'node_disk_writes_completed_total' THEN 'io_writes' END AS field, l.prev_ts_ns, l.ts_ns, l.value - l.prev_value AS value
FROM linked l LEFT JOIN servers m ON m.site_id = l.site_id AND m.map_instance = l.instance
WHERE l.prev_ts_ns IS NOT NULL
