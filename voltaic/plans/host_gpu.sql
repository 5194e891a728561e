-- GPU power, fan and busy-fraction gauges per GPU.
WITH lines AS (
    SELECT "offset", agent, received_at,
           regexp_extract(line, '^((?:[^\\ ,]|\\.)[^\\ ,]*(?:\\.[^\\ ,]*)*)((?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)*) ((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F))(?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F)))*) (-?[0-9]+)$', ['m', 'tagset', 'fieldset', 't']) AS p
    FROM agent_lines
    WHERE regexp_full_match(line, '^((?:[^\\ ,]|\\.)[^\\ ,]*(?:\\.[^\\ ,]*)*)((?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)*) ((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F))(?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F)))*) (-?[0-9]+)$')
), points AS (
    SELECT "offset", agent, received_at, TRY_CAST(p.t AS BIGINT) AS ts_ns,
           regexp_replace(p.m, '\\([ ,=])', '\1', 'g') AS measurement,
           nullif(regexp_replace(regexp_extract(p.tagset, ',server_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') AS server_id,
           nullif(regexp_replace(regexp_extract(p.tagset, ',index=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') AS index,
           CASE WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)power_draw=([^,]*)', 1), '^[-+]?[0-9]+[iu]$') THEN CAST(substr(regexp_extract(p.fieldset, '(?:^|,)power_draw=([^,]*)', 1), 1, length(regexp_extract(p.fieldset, '(?:^|,)power_draw=([^,]*)', 1)) - 1) AS DOUBLE) WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)power_draw=([^,]*)', 1), '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN CAST(regexp_extract(p.fieldset, '(?:^|,)power_draw=([^,]*)', 1) AS DOUBLE) END AS f_power_draw,
           CASE WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)fan_speed=([^,]*)', 1), '^[-+]?[0-9]+[iu]$') THEN CAST(substr(regexp_extract(p.fieldset, '(?:^|,)fan_speed=([^,]*)', 1), 1, length(regexp_extract(p.fieldset, '(?:^|,)fan_speed=([^,]*)', 1)) - 1) AS DOUBLE) WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)fan_speed=([^,]*)', 1), '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN CAST(regexp_extract(p.fieldset, '(?:^|,)fan_speed=([^,]*)', 1) AS DOUBLE) END AS f_fan_speed,
           CASE WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)utilization_gpu=([^,]*)', 1), '^[-+]?[0-9]+[iu]$') THEN CAST(substr(regexp_extract(p.fieldset, '(?:^|,)utilization_gpu=([^,]*)', 1), 1, length(regexp_extract(p.fieldset, '(?:^|,)utilization_gpu=([^,]*)', 1)) - 1) AS DOUBLE) WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)utilization_gpu=([^,]*)', 1), '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN CAST(regexp_extract(p.fieldset, '(?:^|,)utilization_gpu=([^,]*)', 1) AS DOUBLE) END AS f_utilization_gpu
    FROM lines
    WHERE regexp_replace(p.m, '\\([ ,=])', '\1', 'g') IN ('nvidia_smi')
      AND nullif(regexp_replace(regexp_extract(p.tagset, ',server_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') IS NOT NULL AND TRY_CAST(p.t AS BIGINT) IS NOT NULL
), samples AS (
    SELECT "offset", server_id, "index" AS gpu, ts_ns, kv.field AS field, kv.value AS value
    FROM (SELECT *, unnest([{'field': 'power_draw', 'value': f_power_draw}, {'field': 'fan_speed', 'value': f_fan_speed}, {'field': 'utilization_gpu', 'value': f_utilization_gpu}]) AS kv FROM points)
    WHERE kv.value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_id, "index", kv.field, ts_ns ORDER BY "offset") = 1
)
SELECT server_id, gpu,
       CASE field WHEN 'power_draw' THEN 'gpu_energy_consumption_watts'
                  WHEN 'fan_speed' THEN 'gpu_fan_speed_rpm' ELSE 'gpu_busy_fraction' END AS field,
       ts_ns,
       CASE WHEN field = 'utilization_gpu' THEN value * 0.01 ELSE value END AS value
FROM samples
