-- Distinct (sku_id, sku_type) pairs of the latest item-snapshot day.
SELECT DISTINCT sku_id, sku_type FROM (
  SELECT sku_id, 'combine' AS sku_type FROM erp_combo_skus
  WHERE dayid = (SELECT max(dayid) FROM erp_item_skus)
  UNION ALL
  SELECT sku_id, sku_type FROM erp_item_skus
  WHERE dayid = (SELECT max(dayid) FROM erp_item_skus)
) t
