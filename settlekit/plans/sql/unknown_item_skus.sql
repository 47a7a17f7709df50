-- Items whose SKU has no pair in that day's SKU dimension.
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
),
dim AS (
  SELECT DISTINCT dayid, sku_id FROM (
    SELECT dayid, sku_id FROM erp_combo_skus
    UNION ALL
    SELECT dayid, sku_id FROM erp_item_skus
  ) t
),
items AS (
  SELECT dayid, data_id, json_extract_string(item, '$.sku_id') AS sku_id FROM elems
)
SELECT i.dayid, i.sku_id, count(*) AS n_items, count(DISTINCT i.data_id) AS n_orders
FROM items i
WHERE i.sku_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.dayid = i.dayid AND d.sku_id = i.sku_id)
GROUP BY i.dayid, i.sku_id
