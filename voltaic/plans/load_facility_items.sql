-- Polled facility items as key, numeric value and clock.
WITH items AS (
    SELECT p.poll_id, p.site_id, p.polled_at, i AS pos,
           json_extract_string(p.response, '$.result[' || i || '].key_') AS key,
           json_extract_string(p.response, '$.result[' || i || '].lastclock') AS lastclock,
           json_extract_string(p.response, '$.result[' || i || '].lastvalue') AS lastvalue
    FROM facility_polls p, range(CAST(json_array_length(p.response, '$.result') AS BIGINT)) t(i)
    WHERE json_valid(p.response) AND json_type(p.response, '$.result') = 'ARRAY'
), last_items AS (
    SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY poll_id, key ORDER BY pos DESC) = 1
), usable AS (
    SELECT poll_id, site_id, polled_at, key, CAST(lastclock AS BIGINT) AS clock, CAST(lastvalue AS DOUBLE) AS value
    FROM last_items
    WHERE regexp_full_match(lastvalue, '[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?') AND regexp_full_match(lastclock, '[-+]?[0-9]+')
)
SELECT * FROM usable
