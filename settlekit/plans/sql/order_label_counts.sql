-- Distinct orders per load day and trimmed label.
WITH parts AS (
  SELECT dayid, data_id,
         trim(unnest(string_split(json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.labels'), ','))) AS label
  FROM wms_documents
  WHERE data_type = 'saleOrder' AND coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false)
)
SELECT dayid, label, count(DISTINCT data_id) AS n_orders
FROM parts
WHERE label <> ''
GROUP BY dayid, label
