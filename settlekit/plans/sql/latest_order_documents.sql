-- Latest version per (data_id, wms_name) of sale-order documents.
SELECT data_id, wms_name, content, create_time, edit_time, dayid, n_versions
FROM (
  SELECT *,
         count(*) OVER (PARTITION BY data_id, wms_name) AS n_versions,
         row_number() OVER (PARTITION BY data_id, wms_name
                            ORDER BY edit_time DESC, dayid DESC, content DESC, create_time DESC) AS rn
  FROM wms_documents
  WHERE data_type = 'saleOrder'
) t
WHERE rn = 1
