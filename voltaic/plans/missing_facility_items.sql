-- Expected facility items that a poll lacks.
WITH polls AS (
    SELECT p.poll_id, p.site_id, p.polled_at, s.item_prefix,
           list_transform(range(CAST(json_array_length(p.response, '$.result') AS BIGINT)),
                          lambda i: json_extract_string(p.response, '$.result[' || i || '].key_')) AS present,
           [s.item_prefix || '_Heat_Pump_Power', s.item_prefix || '_Office_Power', s.item_prefix || '_Generators_Power', s.item_prefix || '_Total_Grid_Power', s.item_prefix || '_Power_PV', s.item_prefix || '_Total_IT_Power_Basic_Res', s.item_prefix || '_Total_IT_Power_Intermediate_Res', s.item_prefix || '_PUE_Basic_Res', s.item_prefix || '_PUE_Intermediate_Res'] AS expected
    FROM facility_polls p JOIN sites s ON s.site_id = p.site_id
    WHERE json_valid(p.response) AND json_type(p.response, '$.result') = 'ARRAY'
)
SELECT poll_id, site_id, polled_at, missing_key
FROM (SELECT poll_id, site_id, polled_at, present, unnest(expected) AS missing_key FROM polls)
WHERE NOT list_contains(present, missing_key)
