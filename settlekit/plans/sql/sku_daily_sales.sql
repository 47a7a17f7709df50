-- Sales per creation day and SKU over the latest version of each order.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY data_id, wms_name
                                 ORDER BY edit_time DESC NULLS LAST, dayid DESC NULLS LAST, content DESC NULLS LAST, create_time DESC NULLS LAST) AS rn
    FROM wms_documents WHERE data_type = 'saleOrder') t
  WHERE rn = 1 AND coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false)
),
items AS (
  SELECT data_id, wms_name, left(create_time, 10) AS day, unnest(json_extract(content, '$.items[*]')) AS item
  FROM latest
  WHERE json_type(content, '$.items') = 'ARRAY'
    AND coalesce(lower(json_extract_string(content, '$.status')) NOT IN ('cancelled', 'merged', 'split'), true)
),
cells AS (
  SELECT day, json_extract_string(item, '$.sku_id') AS sku_id, (data_id, wms_name) AS one_order,
         TRY_CAST(json_extract_string(item, '$.qty') AS DECIMAL(38,18)) AS qty,
         TRY_CAST(json_extract_string(item, '$.amount') AS DECIMAL(38,18)) AS amount,
         lower(json_extract_string(item, '$.refund_status')) = 'success' AS refunded
  FROM items WHERE json_type(item) = 'OBJECT'
)
SELECT day, sku_id, count(DISTINCT one_order) AS n_orders, count(*) AS n_items, sum(qty) AS qty, sum(amount) AS amount,
       sum(amount) FILTER (WHERE refunded) AS refunded_amount
FROM cells GROUP BY day, sku_id
