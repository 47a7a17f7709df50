-- SKUs with two or more types (NULL counting) on a day.
WITH pairs AS (
  SELECT DISTINCT dayid, sku_id, sku_type FROM (
    SELECT dayid, sku_id, 'combine' AS sku_type FROM erp_combo_skus
    UNION ALL
    SELECT dayid, sku_id, sku_type FROM erp_item_skus
  ) t
)
SELECT dayid, sku_id,
       list_sort(list(sku_type) FILTER (WHERE sku_type IS NOT NULL)) AS types,
       CAST(count(*) AS INTEGER) AS n_types
FROM pairs
GROUP BY dayid, sku_id
HAVING count(*) >= 2
