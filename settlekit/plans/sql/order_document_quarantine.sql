-- Sale-order rows that cannot be loaded, with the first failing reason.
SELECT * FROM (
  SELECT data_id, wms_name, content, create_time, edit_time, data_type, dayid,
         CASE WHEN NOT coalesce(coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false), false) THEN 'bad_json'
              WHEN NOT json_exists((CASE WHEN json_valid(content) THEN content END), '$.items') THEN 'missing_items'
              WHEN wms_name IS NULL THEN 'missing_wms'
         END AS reason
  FROM wms_documents WHERE data_type = 'saleOrder'
) t WHERE reason IS NOT NULL
