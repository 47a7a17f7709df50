-- Non-NULL date field values that do not name a real calendar time.
WITH docs AS (
  SELECT data_id, wms_name, dayid, content FROM wms_documents WHERE data_type = 'saleOrder' AND coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false)
),
vals AS (
  SELECT data_id, wms_name, dayid, 'send_date' AS field, json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.send_date') AS raw_value FROM docs
  UNION ALL
  SELECT data_id, wms_name, dayid, 'pay_date' AS field, json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.pay_date') AS raw_value FROM docs
  UNION ALL
  SELECT data_id, wms_name, dayid, 'order_date' AS field, json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.order_date') AS raw_value FROM docs
  UNION ALL
  SELECT data_id, wms_name, dayid, 'created' AS field, json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.created') AS raw_value FROM docs
  UNION ALL
  SELECT data_id, wms_name, dayid, 'modified' AS field, json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.modified') AS raw_value FROM docs
  UNION ALL
  SELECT data_id, wms_name, dayid, 'plan_delivery_date' AS field, json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.plan_delivery_date') AS raw_value FROM docs
  UNION ALL
  SELECT data_id, wms_name, dayid, 'end_time' AS field, json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.end_time') AS raw_value FROM docs
),
norm AS (
  SELECT *, trim(replace(raw_value, '/', '-'), ' ') AS t FROM vals WHERE raw_value IS NOT NULL
)
SELECT DISTINCT data_id, wms_name, dayid, field, raw_value
FROM norm
WHERE NOT (regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
           AND TRY_CAST(t AS TIMESTAMP) IS NOT NULL
           AND coalesce(TRY_CAST(split_part(split_part(t, ' ', 2), ':', 1) AS INTEGER), 0) < 24)
