-- Lines landing more than five minutes after collection, per agent and day.
WITH lines AS (
    SELECT "offset", agent, received_at,
           regexp_extract(line, '^((?:[^\\ ,]|\\.)[^\\ ,]*(?:\\.[^\\ ,]*)*)((?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)*) ((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F))(?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F)))*) (-?[0-9]+)$', ['m', 'tagset', 'fieldset', 't']) AS p
    FROM agent_lines
    WHERE regexp_full_match(line, '^((?:[^\\ ,]|\\.)[^\\ ,]*(?:\\.[^\\ ,]*)*)((?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)*) ((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F))(?:,(?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*=(?:"[^"\\]*(?:\\.[^"\\]*)*"|[-+]?[0-9]+i|[0-9]+u|[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?:true|True|TRUE|t|T|false|False|FALSE|f|F)))*) (-?[0-9]+)$')
), points AS (
    SELECT "offset", agent, received_at, TRY_CAST(p.t AS BIGINT) AS ts_ns,
           regexp_replace(p.m, '\\([ ,=])', '\1', 'g') AS measurement,
           nullif(regexp_replace(regexp_extract(p.tagset, ',server_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') AS server_id
    FROM lines
    WHERE nullif(regexp_replace(regexp_extract(p.tagset, ',server_id=((?:[^\\ ,=]|\\.)[^\\ ,=]*(?:\\.[^\\ ,=]*)*)', 1), '\\([ ,=])', '\1', 'g'), '') IS NOT NULL AND TRY_CAST(p.t AS BIGINT) IS NOT NULL
)
SELECT agent, CAST(to_timestamp(CAST(ts_ns // 1000000000 AS DOUBLE)) AS DATE) AS date, count(*) AS late_lines, max(lateness_s) AS max_lateness_s
FROM (SELECT *, CAST(epoch_us(received_at) * 1000 - ts_ns AS DOUBLE) / 1e9 AS lateness_s FROM points)
WHERE lateness_s > 300 GROUP BY ALL
