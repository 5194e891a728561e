-- Samples newer than everything received earlier for their series.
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
           list_sort(map_entries(metric)) AS series
    FROM samples
), ordered AS (
    SELECT *, max(ts_ns) OVER (PARTITION BY measurement, series ORDER BY polled_at, line_id, pos
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM timed
)
SELECT CASE WHEN cardinality(metric) = 1 THEN measurement
            ELSE measurement || ',' || array_to_string(list_transform(list_filter(series, lambda e: e.key <> '__name__'), lambda e: e.key || '=' || e.value), ',') END AS series,
       line_id, CAST(pos AS INTEGER) AS pos, ts_ns, value
FROM ordered WHERE seen IS NULL OR ts_ns > seen
