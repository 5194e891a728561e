-- Server power and fan speed gauges, renamed.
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
           CASE WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)value=([^,]*)', 1), '^[-+]?[0-9]+[iu]$') THEN CAST(substr(regexp_extract(p.fieldset, '(?:^|,)value=([^,]*)', 1), 1, length(regexp_extract(p.fieldset, '(?:^|,)value=([^,]*)', 1)) - 1) AS DOUBLE) WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)value=([^,]*)', 1), '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN CAST(regexp_extract(p.fieldset, '(?:^|,)value=([^,]*)', 1) AS DOUBLE) END AS f_value
    FROM lines
    WHERE regexp_replace(p.m, '\\([ ,=])', '\1', 'g') IN ('ipmi_sensor')
      AND nullif(regexp_replace(regexp_extract(p.tagset, ',server_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') IS NOT NULL AND TRY_CAST(p.t AS BIGINT) IS NOT NULL
), readings AS (
    SELECT "offset", server_id, name AS sensor, ts_ns, f_value AS value FROM points
    WHERE f_value IS NOT NULL AND (name = 'instantaneous_power_reading' OR starts_with(name, 'fan'))
    QUALIFY row_number() OVER (PARTITION BY server_id, name, ts_ns ORDER BY "offset") = 1
)
SELECT server_id, sensor,
       CASE WHEN sensor = 'instantaneous_power_reading' THEN 'server_energy_consumption_watts'
            ELSE 'server_fan_speed_rpm' END AS field,
       ts_ns, value
FROM readings
