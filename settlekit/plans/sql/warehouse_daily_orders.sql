-- Daily rows, distinct orders, items and paid total per warehouse.
SELECT dayid, wms_name, count(*) AS n_rows, count(DISTINCT data_id) AS n_orders,
       CAST(coalesce(sum(CASE WHEN coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false) AND json_type((CASE WHEN json_valid(content) THEN content END), '$.items') = 'ARRAY'
                              THEN json_array_length((CASE WHEN json_valid(content) THEN content END), '$.items') ELSE 0 END), 0) AS BIGINT) AS n_items,
       CAST(sum(CASE WHEN json_valid(content) AND json_type((CASE WHEN json_valid(content) THEN content END), '$.pays') = 'ARRAY'
            THEN list_sum(list_transform(json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.pays[*].amount'),
                                         lambda x: TRY_CAST(x AS DECIMAL(18,4)))) END) AS DECIMAL(28,4)) AS paid_total
FROM wms_documents
WHERE data_type = 'saleOrder'
GROUP BY dayid, wms_name
