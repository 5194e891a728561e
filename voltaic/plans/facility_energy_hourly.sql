-- Hourly server energy per facility in kWh.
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
           nullif(regexp_replace(regexp_extract(p.tagset, ',facility_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') AS facility_id,
           nullif(regexp_replace(regexp_extract(p.tagset, ',rack_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') AS rack_id,
           CASE WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)value=([^,]*)', 1), '^[-+]?[0-9]+[iu]$') THEN CAST(substr(regexp_extract(p.fieldset, '(?:^|,)value=([^,]*)', 1), 1, length(regexp_extract(p.fieldset, '(?:^|,)value=([^,]*)', 1)) - 1) AS DOUBLE) WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)value=([^,]*)', 1), '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN CAST(regexp_extract(p.fieldset, '(?:^|,)value=([^,]*)', 1) AS DOUBLE) END AS f_value
    FROM lines
    WHERE regexp_replace(p.m, '\\([ ,=])', '\1', 'g') IN ('ipmi_sensor')
      AND nullif(regexp_replace(regexp_extract(p.tagset, ',server_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') IS NOT NULL AND TRY_CAST(p.t AS BIGINT) IS NOT NULL
), readings AS (
    SELECT "offset", agent, server_id, facility_id, rack_id, ts_ns, f_value AS value FROM points
    WHERE name = 'instantaneous_power_reading' AND f_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_id, ts_ns ORDER BY "offset") = 1
), intervals AS (
    SELECT *, CAST(next_ts_ns - ts_ns AS DOUBLE) / 1e9 AS span_s, value * (CAST(next_ts_ns - ts_ns AS DOUBLE) / 1e9) AS joules
    FROM (SELECT *, lead(ts_ns) OVER (PARTITION BY server_id ORDER BY ts_ns) AS next_ts_ns FROM readings)
    WHERE next_ts_ns IS NOT NULL AND CAST(next_ts_ns - ts_ns AS DOUBLE) / 1e9 < 86400
)
SELECT facility_id, to_timestamp(CAST((ts_ns // 3600000000000) * 3600 AS DOUBLE)) AS hour,
       CAST(sum(CAST(joules AS DECIMAL(38, 12))) AS DOUBLE) / 3600000.0 AS energy_kwh, count(DISTINCT server_id) AS servers
FROM intervals WHERE facility_id IS NOT NULL GROUP BY ALL
