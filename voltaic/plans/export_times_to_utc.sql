-- Exported timestamps in true UTC, next to the earlier offset rule.
WITH parsed AS (
    SELECT e.line_id, s.store_time_zone AS zone,
           CASE WHEN json_valid(e.line) THEN CAST(json_extract(e.line, '$.timestamps') AS BIGINT[]) END AS tss
    FROM export_lines e LEFT JOIN sites s ON s.site_id = e.site_id
    WHERE trim(e.line) <> ''
), stamps AS (
    SELECT line_id, zone, i AS pos, tss[i + 1] AS raw_ms
    FROM (SELECT *, unnest(range(len(tss))) AS i FROM parsed WHERE tss IS NOT NULL)
)
SELECT line_id, CAST(pos AS INTEGER) AS pos, raw_ms,
       CASE WHEN zone IS NULL OR zone = 'UTC' THEN raw_ms * 1000000
            ELSE epoch_ns(timezone(zone, make_timestamp(raw_ms * 1000))) END AS ts_ns,
       CASE WHEN zone IS NULL OR zone = 'UTC' THEN raw_ms * 1000000
            ELSE raw_ms * 1000000 - 1000000000 * CAST(epoch(timezone(zone, make_timestamptz(raw_ms * 1000)) ) - epoch(make_timestamp(raw_ms * 1000)) AS BIGINT) END AS compat_ts_ns
FROM stamps
