-- Consecutive facility power readings differenced per elapsed hour.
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
), mapped AS (
    SELECT u.*, s.facility_id, s.country_code, substr(u.key, length(s.item_prefix) + 2) AS item
    FROM usable u JOIN sites s ON s.site_id = u.site_id
    WHERE starts_with(u.key, s.item_prefix || '_') AND substr(u.key, length(s.item_prefix) + 2) IN ('Heat_Pump_Power', 'Office_Power', 'Generators_Power', 'Total_Grid_Power', 'Power_PV', 'Total_IT_Power_Basic_Res', 'Total_IT_Power_Intermediate_Res')
), deduped AS (
    SELECT * FROM mapped
    QUALIFY row_number() OVER (PARTITION BY site_id, item, clock ORDER BY polled_at DESC, poll_id DESC) = 1
), linked AS (
    SELECT *, lag(clock) OVER w AS prev_clock, lag(value) OVER w AS prev_value
    FROM deduped WINDOW w AS (PARTITION BY site_id, item ORDER BY clock)
)
SELECT site_id, item, prev_clock, clock, (value - prev_value) / ((clock - prev_clock) / 3600.0) AS value_per_hour
FROM linked WHERE prev_clock IS NOT NULL
