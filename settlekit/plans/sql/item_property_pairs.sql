-- Key/value pairs of item properties of the latest documents; the last repeat wins.
WITH latest AS (
  SELECT data_id, wms_name, content FROM (
    SELECT *, row_number() OVER (PARTITION BY data_id, wms_name
                                 ORDER BY edit_time DESC, dayid DESC, content DESC, create_time DESC) AS rn
    FROM wms_documents WHERE data_type = 'saleOrder'
  ) t WHERE rn = 1
),
docs AS (
  SELECT data_id, wms_name, json_extract((CASE WHEN json_valid(content) THEN content END), '$.items') AS items
  FROM latest WHERE coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(content) THEN content END), '$.items') = 'ARRAY'
),
elems AS (
  SELECT data_id, wms_name,
         unnest(json_extract(items, '$[*]')) AS item,
         unnest(generate_series(0, CAST(json_array_length(items) AS BIGINT) - 1)) AS item_index
  FROM docs
),
entries AS (
  SELECT data_id, wms_name, item_index,
         unnest(string_split(json_extract_string(item, '$.properties_value'), ';')) AS entry,
         unnest(generate_series(1, CAST(len(string_split(json_extract_string(item, '$.properties_value'), ';')) AS BIGINT))) AS pos
  FROM elems
),
pairs AS (
  SELECT data_id, wms_name, item_index, pos,
         trim(split_part(entry, ':', 1)) AS prop_key,
         trim(substr(entry, strpos(entry, ':') + 1)) AS prop_value
  FROM entries
  WHERE strpos(entry, ':') > 0
)
SELECT data_id, wms_name, CAST(item_index AS INTEGER) AS item_index, prop_key, prop_value
FROM (
  SELECT *, row_number() OVER (PARTITION BY data_id, wms_name, item_index, prop_key
                               ORDER BY pos DESC) AS rn
  FROM pairs WHERE prop_key <> ''
) t
WHERE rn = 1
