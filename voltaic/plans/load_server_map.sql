-- Instance to server id from each remote site's current published map.
WITH current_map AS (
    SELECT site_id, published_at, body FROM server_maps
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY published_at DESC, map_id DESC) = 1
)
SELECT site_id, k AS instance, json_extract_string(body, '$."' || k || '"') AS server_id, published_at
FROM (SELECT site_id, published_at, body, unnest(json_keys(body)) AS k FROM current_map)
