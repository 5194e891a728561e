-- Per-interval disk operation and byte deltas of sda and sdb, renamed.
WITH lines AS (
    SELECT "offset", agent, received_at,
           regexp_extract(line, '^((?:[^\\ ,]|\\.)[^\\ ,]*(?:\\.[^\\ ,]*)*)((?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)*) ((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F))(?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F)))*) (-?[0-9]+)$', ['m', 'tagset', 'fieldset', 't']) AS p
    FROM agent_lines
    WHERE regexp_full_match(line, '^((?:[^\\ ,]|\\.)[^\\ ,]*(?:\\.[^\\ ,]*)*)((?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)*) ((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F))(?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F)))*) (-?[0-9]+)$')
), points AS (
    SELECT "offset", agent, received_at, TRY_CAST(p.t AS BIGINT) AS ts_ns,
           regexp_replace(p.m, '\\([ ,=])', '\1', 'g') AS measurement,
           nullif(regexp_replace(regexp_extract(p.tagset, ',server_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') AS server_id,
           nullif(regexp_replace(regexp_extract(p.tagset, ',name=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') AS name,
           CASE WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)reads=([^,]*)', 1), '^[-+]?[0-9]+[iu]$') THEN CAST(substr(regexp_extract(p.fieldset, '(?:^|,)reads=([^,]*)', 1), 1, length(regexp_extract(p.fieldset, '(?:^|,)reads=([^,]*)', 1)) - 1) AS DOUBLE) WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)reads=([^,]*)', 1), '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN CAST(regexp_extract(p.fieldset, '(?:^|,)reads=([^,]*)', 1) AS DOUBLE) END AS f_reads,
           CASE WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)writes=([^,]*)', 1), '^[-+]?[0-9]+[iu]$') THEN CAST(substr(regexp_extract(p.fieldset, '(?:^|,)writes=([^,]*)', 1), 1, length(regexp_extract(p.fieldset, '(?:^|,)writes=([^,]*)', 1)) - 1) AS DOUBLE) WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)writes=([^,]*)', 1), '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN CAST(regexp_extract(p.fieldset, '(?:^|,)writes=([^,]*)', 1) AS DOUBLE) END AS f_writes,
           CASE WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)read_bytes=([^,]*)', 1), '^[-+]?[0-9]+[iu]$') THEN CAST(substr(regexp_extract(p.fieldset, '(?:^|,)read_bytes=([^,]*)', 1), 1, length(regexp_extract(p.fieldset, '(?:^|,)read_bytes=([^,]*)', 1)) - 1) AS DOUBLE) WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)read_bytes=([^,]*)', 1), '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN CAST(regexp_extract(p.fieldset, '(?:^|,)read_bytes=([^,]*)', 1) AS DOUBLE) END AS f_read_bytes,
           CASE WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)write_bytes=([^,]*)', 1), '^[-+]?[0-9]+[iu]$') THEN CAST(substr(regexp_extract(p.fieldset, '(?:^|,)write_bytes=([^,]*)', 1), 1, length(regexp_extract(p.fieldset, '(?:^|,)write_bytes=([^,]*)', 1)) - 1) AS DOUBLE) WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)write_bytes=([^,]*)', 1), '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN CAST(regexp_extract(p.fieldset, '(?:^|,)write_bytes=([^,]*)', 1) AS DOUBLE) END AS f_write_bytes
    FROM lines
    WHERE regexp_replace(p.m, '\\([ ,=])', '\1', 'g') IN ('diskio')
      AND nullif(regexp_replace(regexp_extract(p.tagset, ',server_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') IS NOT NULL AND TRY_CAST(p.t AS BIGINT) IS NOT NULL
), samples AS (
    SELECT "offset", server_id, name AS device, ts_ns, kv.field AS field, kv.value AS value
    FROM (SELECT *, unnest([{'field': 'reads', 'value': f_reads}, {'field': 'writes', 'value': f_writes}, {'field': 'read_bytes', 'value': f_read_bytes}, {'field': 'write_bytes', 'value': f_write_bytes}]) AS kv FROM points)
    WHERE kv.value IS NOT NULL AND name IN ('sda', 'sdb')
    QUALIFY row_number() OVER (PARTITION BY server_id, name, kv.field, ts_ns ORDER BY "offset") = 1
), linked AS (
    SELECT *, lag(ts_ns) OVER w AS prev_ts_ns, lag(value) OVER w AS prev_value
    FROM samples WINDOW w AS (PARTITION BY server_id, device, field ORDER BY ts_ns)
)
SELECT server_id, device, CASE field WHEN 'reads' THEN 'io_reads' WHEN 'writes' THEN 'io_writes' WHEN 'read_bytes' THEN 'io_bytes_read' WHEN 'write_bytes' THEN 'io_bytes_written' END AS field, prev_ts_ns, ts_ns, value - prev_value AS value
FROM linked WHERE prev_ts_ns IS NOT NULL
