-- Busy fraction per CPU core from active-usage percent.
WITH lines AS (
    SELECT "offset", agent, received_at,
           regexp_extract(line, '^((?:[^\\ ,]|\\.)[^\\ ,]*(?:\\.[^\\ ,]*)*)((?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)*) ((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F))(?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F)))*) (-?[0-9]+)$', ['m', 'tagset', 'fieldset', 't']) AS p
    FROM agent_lines
    WHERE regexp_full_match(line, '^((?:[^\\ ,]|\\.)[^\\ ,]*(?:\\.[^\\ ,]*)*)((?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)*) ((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F))(?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F)))*) (-?[0-9]+)$')
), points AS (
    SELECT "offset", agent, received_at, TRY_CAST(p.t AS BIGINT) AS ts_ns,
           regexp_replace(p.m, '\\([ ,=])', '\1', 'g') AS measurement,
           nullif(regexp_replace(regexp_extract(p.tagset, ',server_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') AS server_id,
           nullif(regexp_replace(regexp_extract(p.tagset, ',cpu=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') AS cpu,
           CASE WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)usage_active=([^,]*)', 1), '^[-+]?[0-9]+[iu]$') THEN CAST(substr(regexp_extract(p.fieldset, '(?:^|,)usage_active=([^,]*)', 1), 1, length(regexp_extract(p.fieldset, '(?:^|,)usage_active=([^,]*)', 1)) - 1) AS DOUBLE) WHEN regexp_matches(regexp_extract(p.fieldset, '(?:^|,)usage_active=([^,]*)', 1), '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN CAST(regexp_extract(p.fieldset, '(?:^|,)usage_active=([^,]*)', 1) AS DOUBLE) END AS f_usage_active
    FROM lines
    WHERE regexp_replace(p.m, '\\([ ,=])', '\1', 'g') IN ('cpu')
      AND nullif(regexp_replace(regexp_extract(p.tagset, ',server_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') IS NOT NULL AND TRY_CAST(p.t AS BIGINT) IS NOT NULL
)
SELECT server_id, cpu, ts_ns, f_usage_active * 0.01 AS cpu_busy_fraction
FROM points
WHERE f_usage_active IS NOT NULL AND regexp_full_match(cpu, 'cpu[0-9]+')
QUALIFY row_number() OVER (PARTITION BY server_id, cpu, ts_ns ORDER BY "offset") = 1
