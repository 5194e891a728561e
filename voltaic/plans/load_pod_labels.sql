-- Current labels per pod sandbox from container listings.
WITH mentions AS (
    SELECT l.listing_id, l.agent, l.listed_at, x.pos, x.pod_id, x.labels
    FROM container_listings l,
         LATERAL (SELECT i AS pos, json_extract_string(l.body, '$.containers[' || i || '].podSandboxId') AS pod_id,
                         CAST(json_extract(l.body, '$.containers[' || i || '].labels') AS MAP(VARCHAR, VARCHAR)) AS labels
                  FROM range(CAST(json_array_length(l.body, '$.containers') AS BIGINT)) t(i)) x
    WHERE x.pod_id IS NOT NULL AND x.pod_id <> ''
)
SELECT pod_id, agent, listed_at, coalesce(labels, MAP {}) AS labels FROM mentions
QUALIFY row_number() OVER (PARTITION BY pod_id ORDER BY listed_at DESC, listing_id DESC, pos DESC) = 1
