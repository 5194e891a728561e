-- Share of each guarded interval spent in each non-idle CPU mode.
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
    FROM (SELECT *, unnest(range(len(tss))) AS i FROM parsed WHERE name IN ('node_cpu_seconds_total') AND len(vals) = len(tss))
), timed AS (
    SELECT *, CASE WHEN zone IS NULL OR zone = 'UTC' THEN raw_ms * 1000000
                   ELSE epoch_ns(timezone(zone, make_timestamp(raw_ms * 1000))) END AS ts_ns,
           list_sort(map_entries(metric)) AS series, metric['instance'] AS instance, metric['cpu'] AS cpu, metric['mode'] AS mode
    FROM samples
), deduped AS (
    SELECT * FROM timed WHERE mode <> 'idle'
    QUALIFY row_number() OVER (PARTITION BY measurement, series, ts_ns ORDER BY polled_at DESC, line_id DESC, pos) = 1
), linked AS (
    SELECT *, lag(ts_ns) OVER w AS prev_ts_ns, lag(value) OVER w AS prev_value
    FROM deduped WINDOW w AS (PARTITION BY instance, cpu, mode ORDER BY ts_ns, series)
), intervals AS (
    SELECT *, CAST((ts_ns - ts_ns % 1000000000) - (prev_ts_ns - prev_ts_ns % 1000000000) AS DOUBLE) / 1e9 AS dt FROM linked WHERE prev_ts_ns IS NOT NULL
)
SELECT instance, cpu, mode, prev_ts_ns, ts_ns, (value - prev_value) / dt AS cpu_not_idle_fraction
FROM intervals WHERE dt <> 0 AND dt < 86400
