-- Busy fraction per container cgroup and CPU, unchanged repeats suppressed.
WITH RECURSIVE pages AS (
    SELECT scrape_id, agent, scraped_at,
           list_filter(string_split_regex(body, '\r?\n'), lambda x: x <> '' AND NOT starts_with(x, '#')) AS lines
    FROM metric_scrapes
), sample_lines AS (
    SELECT scrape_id, agent, scraped_at, CAST(i + 1 AS INTEGER) AS sample_no, lines[i + 1] AS text
    FROM (SELECT *, unnest(range(len(lines))) AS i FROM pages)
), samples AS (
    SELECT l.scrape_id, l.sample_no, l.agent, a.server_id,
           regexp_extract(text, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{((?:[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*")*,?)?)\})?[ \t]+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|[-+]?Inf)(?:[ \t]+(-?[0-9]+))?[ \t]*$', 1) AS name,
           regexp_extract(text, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{((?:[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*")*,?)?)\})?[ \t]+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|[-+]?Inf)(?:[ \t]+(-?[0-9]+))?[ \t]*$', 2) AS label_part,
           TRY_CAST(regexp_extract(text, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{((?:[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*")*,?)?)\})?[ \t]+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|[-+]?Inf)(?:[ \t]+(-?[0-9]+))?[ \t]*$', 3) AS DOUBLE) AS value,
           CASE WHEN regexp_extract(text, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{((?:[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*")*,?)?)\})?[ \t]+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|[-+]?Inf)(?:[ \t]+(-?[0-9]+))?[ \t]*$', 4) <> ''
                THEN CAST(regexp_extract(text, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{((?:[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*")*,?)?)\})?[ \t]+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|[-+]?Inf)(?:[ \t]+(-?[0-9]+))?[ \t]*$', 4) AS BIGINT) * 1000000
                ELSE epoch_us(l.scraped_at) * 1000 END AS ts_ns
    FROM sample_lines l LEFT JOIN agents a ON a.agent = l.agent
    WHERE regexp_full_match(text, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{((?:[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="[^"\\]*(?:\\.[^"\\]*)*")*,?)?)\})?[ \t]+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|[-+]?Inf)(?:[ \t]+(-?[0-9]+))?[ \t]*$')
), cpu AS (
    SELECT scrape_id, sample_no, server_id, ts_ns, value,
           nullif(regexp_extract(label_part, '(?:^|,)id="((?:[^"\\]|\\.)*)"', 1), '') AS id,
           nullif(regexp_extract(label_part, '(?:^|,)cpu="((?:[^"\\]|\\.)*)"', 1), '') AS cpu,
           label_part
    FROM samples WHERE name = 'container_cpu_usage_seconds_total'
), deduped AS (
    SELECT * FROM cpu
    QUALIFY row_number() OVER (PARTITION BY server_id, id, cpu, ts_ns ORDER BY scrape_id, sample_no) = 1
), pts AS (
    SELECT coalesce(server_id, '') AS sk, coalesce(id, '') AS ik, coalesce(cpu, '') AS ck, *,
           row_number() OVER (PARTITION BY server_id, id, cpu ORDER BY ts_ns) AS rn
    FROM deduped
), walk AS (
    SELECT sk, ik, ck, rn, ts_ns, value, TRUE AS kept, ts_ns AS last_t, value AS last_v FROM pts WHERE rn = 1
    UNION ALL
    SELECT p.sk, p.ik, p.ck, p.rn, p.ts_ns, p.value,
           (p.value <> w.last_v OR p.ts_ns - w.last_t >= 600000000000) AS kept,
           CASE WHEN p.value <> w.last_v OR p.ts_ns - w.last_t >= 600000000000 THEN p.ts_ns ELSE w.last_t END,
           CASE WHEN p.value <> w.last_v OR p.ts_ns - w.last_t >= 600000000000 THEN p.value ELSE w.last_v END
    FROM walk w JOIN pts p ON p.sk = w.sk AND p.ik = w.ik AND p.ck = w.ck AND p.rn = w.rn + 1
), kept AS (
    SELECT p.* FROM pts p JOIN walk w ON p.sk = w.sk AND p.ik = w.ik AND p.ck = w.ck AND p.rn = w.rn
    WHERE w.kept
), linked AS (
    SELECT *, lag(ts_ns) OVER w AS prev_ts_ns, lag(value) OVER w AS prev_value
    FROM kept WINDOW w AS (PARTITION BY server_id, id, cpu ORDER BY ts_ns)
)
SELECT server_id, id, cpu, prev_ts_ns, ts_ns,
       (value - prev_value) / (CAST(ts_ns - prev_ts_ns AS DOUBLE) / 1e9) AS cpu_busy_fraction
FROM linked WHERE prev_ts_ns IS NOT NULL
