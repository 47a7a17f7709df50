-- One row per items element of sale-order documents; items [] gives one all-NULL row.
WITH docs AS (
  SELECT data_id, wms_name, dayid, json_extract((CASE WHEN json_valid(content) THEN content END), '$.items') AS items
  FROM wms_documents
  WHERE data_type = 'saleOrder' AND coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(content) THEN content END), '$.items') = 'ARRAY'
),
elems AS (
  SELECT data_id, wms_name, dayid,
         unnest(json_extract(items, '$[*]')) AS item,
         unnest(generate_series(0, CAST(json_array_length(items) AS BIGINT) - 1)) AS item_index
  FROM docs
)
SELECT data_id, wms_name, dayid, CAST(item_index AS INTEGER) AS item_index,
       json_extract_string(item, '$.is_gift') AS is_gift,
       json_extract_string(item, '$.sku_id') AS sku_id,
       json_extract_string(item, '$.name') AS name,
       json_extract_string(item, '$.refund_status') AS refund_status,
       json_extract_string(item, '$.refund_id') AS refund_id,
       json_extract_string(item, '$.price') AS price,
       json_extract_string(item, '$.outer_oi_id') AS outer_oi_id,
       json_extract_string(item, '$.item_status') AS item_status,
       json_extract_string(item, '$.i_id') AS i_id,
       json_extract_string(item, '$.properties_value') AS properties_value,
       json_extract_string(item, '$.oi_id') AS oi_id,
       json_extract_string(item, '$.amount') AS amount,
       json_extract_string(item, '$.shop_sku_id') AS shop_sku_id,
       json_extract_string(item, '$.raw_so_id') AS raw_so_id,
       json_extract_string(item, '$.qty') AS qty,
       json_extract_string(item, '$.is_presale') AS is_presale,
       json_extract_string(item, '$.base_price') AS base_price,
       json_extract_string(item, '$.pic') AS pic,
       json_extract_string(item, '$.sku_type') AS sku_type,
       json_extract_string(item, '$.shop_i_id') AS shop_i_id,
       json_extract_string(item, '$.buyer_paid_amount') AS buyer_paid_amount,
       json_extract_string(item, '$.seller_income_amount') AS seller_income_amount,
       json_extract_string(item, '$.referrer_id') AS referrer_id
FROM elems
UNION ALL
SELECT data_id, wms_name, dayid, CAST(NULL AS INTEGER) AS item_index,
       CAST(NULL AS VARCHAR) AS is_gift,
       CAST(NULL AS VARCHAR) AS sku_id,
       CAST(NULL AS VARCHAR) AS name,
       CAST(NULL AS VARCHAR) AS refund_status,
       CAST(NULL AS VARCHAR) AS refund_id,
       CAST(NULL AS VARCHAR) AS price,
       CAST(NULL AS VARCHAR) AS outer_oi_id,
       CAST(NULL AS VARCHAR) AS item_status,
       CAST(NULL AS VARCHAR) AS i_id,
       CAST(NULL AS VARCHAR) AS properties_value,
       CAST(NULL AS VARCHAR) AS oi_id,
       CAST(NULL AS VARCHAR) AS amount,
       CAST(NULL AS VARCHAR) AS shop_sku_id,
       CAST(NULL AS VARCHAR) AS raw_so_id,
       CAST(NULL AS VARCHAR) AS qty,
       CAST(NULL AS VARCHAR) AS is_presale,
       CAST(NULL AS VARCHAR) AS base_price,
       CAST(NULL AS VARCHAR) AS pic,
       CAST(NULL AS VARCHAR) AS sku_type,
       CAST(NULL AS VARCHAR) AS shop_i_id,
       CAST(NULL AS VARCHAR) AS buyer_paid_amount,
       CAST(NULL AS VARCHAR) AS seller_income_amount,
       CAST(NULL AS VARCHAR) AS referrer_id
FROM docs WHERE json_array_length(items) = 0
