-- One row per pays element of sale-order documents.
WITH docs AS (
  SELECT data_id, wms_name, dayid, json_extract((CASE WHEN json_valid(content) THEN content END), '$.pays') AS pays
  FROM wms_documents
  WHERE data_type = 'saleOrder' AND coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(content) THEN content END), '$.pays') = 'ARRAY'
      AND json_array_length(json_extract((CASE WHEN json_valid(content) THEN content END), '$.pays')) > 0
),
elems AS (
  SELECT data_id, wms_name, dayid,
         unnest(json_extract(pays, '$[*]')) AS pay,
         unnest(generate_series(0, CAST(json_array_length(pays) AS BIGINT) - 1)) AS pay_index
  FROM docs
)
SELECT data_id, wms_name, dayid, CAST(pay_index AS INTEGER) AS pay_index,
       json_extract_string(pay, '$.amount') AS amount_text,
       TRY_CAST(json_extract_string(pay, '$.amount') AS DECIMAL(18,4)) AS amount
FROM elems
