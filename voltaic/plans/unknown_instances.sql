-- Exported instances missing from their site's current server map.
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
    FROM (SELECT *, unnest(range(len(tss))) AS i FROM parsed WHERE len(vals) = len(tss))
), timed AS (
    SELECT *, CASE WHEN zone IS NULL OR zone = 'UTC' THEN raw_ms * 1000000
                   ELSE epoch_ns(timezone(zone, make_timestamp(raw_ms * 1000))) END AS ts_ns,
           list_sort(map_entries(metric)) AS series, metric['instance'] AS instance
    FROM samples
), current_map AS (
    SELECT site_id, body FROM server_maps
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY published_at DESC, map_id DESC) = 1
), servers AS (
    SELECT site_id, k AS map_instance, json_extract_string(body, '$."' || k || '"') AS map_server
    FROM (SELECT site_id, body, unnest(json_keys(body)) AS k FROM current_map)
), unknown AS (
    SELECT DISTINCT t.site_id, t.instance, t.measurement, t.series, t.ts_ns
    FROM timed t
    WHERE t.instance IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM servers m WHERE m.site_id = t.site_id AND m.map_instance = t.instance)
)
SELECT site_id, instance, count(*) AS samples, min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns
FROM unknown GROUP BY site_id, instance
