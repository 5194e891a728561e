-- Pod label map for every scraped container CPU sample.
WITH pages AS (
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
), pods AS (
    SELECT pod_id, labels FROM (
        SELECT l.listing_id, l.listed_at, x.pos, x.pod_id, x.labels
        FROM container_listings l,
             LATERAL (SELECT i AS pos, json_extract_string(l.body, '$.containers[' || i || '].podSandboxId') AS pod_id,
                             CAST(json_extract(l.body, '$.containers[' || i || '].labels') AS MAP(VARCHAR, VARCHAR)) AS labels
                      FROM range(CAST(json_array_length(l.body, '$.containers') AS BIGINT)) t(i)) x
    )
    WHERE pod_id IS NOT NULL AND pod_id <> ''
    QUALIFY row_number() OVER (PARTITION BY pod_id ORDER BY listed_at DESC, listing_id DESC, pos DESC) = 1
)
SELECT c.scrape_id, c.sample_no, c.pod_id, coalesce(p.labels, CASE WHEN p.pod_id IS NOT NULL THEN MAP {} END) AS labels
FROM (SELECT *, CASE WHEN regexp_matches(id, 'cri-containerd-([^.]*)\.scope')
                     THEN regexp_extract(id, 'cri-containerd-([^.]*)\.scope', 1) END AS pod_id FROM cpu) c
LEFT JOIN pods p ON p.pod_id = c.pod_id
