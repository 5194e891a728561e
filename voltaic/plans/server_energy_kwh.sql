-- Energy per server interval in kWh from exported power samples.
WITH parsed AS (
    SELECT e.line_id, e.polled_at, s.store_time_zone AS zone,
           CASE WHEN json_valid(e.line) THEN json_extract_string(e.line, '$.metric.__name__') END AS name,
           CASE WHEN json_valid(e.line) THEN json_extract_string(e.line, '$.metric.instance') END AS instance,
           CASE WHEN json_valid(e.line) THEN CAST(json_extract(e.line, '$.values') AS DOUBLE[]) END AS vals,
           CASE WHEN json_valid(e.line) THEN CAST(json_extract(e.line, '$.timestamps') AS BIGINT[]) END AS tss
    FROM export_lines e LEFT JOIN sites s ON s.site_id = e.site_id
    WHERE trim(e.line) <> ''
), samples AS (
    SELECT line_id, polled_at, instance, zone, i AS pos, vals[i + 1] AS value, tss[i + 1] AS raw_ms
    FROM (SELECT *, unnest(range(len(tss))) AS i FROM parsed
          WHERE name = 'ipmi_dcmi_power_consumption_watts' AND len(vals) = len(tss))
), timed AS (
    SELECT *, CASE WHEN zone IS NULL OR zone = 'UTC' THEN raw_ms * 1000000
                   ELSE epoch_ns(timezone(zone, make_timestamp(raw_ms * 1000))) END AS ts_ns
    FROM samples
), deduped AS (
    SELECT * FROM timed
    QUALIFY row_number() OVER (PARTITION BY instance, ts_ns ORDER BY polled_at DESC, line_id DESC, pos) = 1
), linked AS (
    SELECT instance, ts_ns, value,
           lag(ts_ns) OVER (PARTITION BY instance ORDER BY ts_ns) AS prev_ts_ns
    FROM deduped
), intervals AS (
    SELECT *, CAST((ts_ns - ts_ns % 1000000000) - (prev_ts_ns - prev_ts_ns % 1000000000) AS DOUBLE) / 1e9 AS dt
    FROM linked WHERE prev_ts_ns IS NOT NULL
)
SELECT instance, ts_ns, prev_ts_ns, value AS watts,
       ((dt / 3600.0) * value) / 1000.0 AS server_energy_consumption_kwh
FROM intervals
WHERE dt <> 0 AND dt < 86400
