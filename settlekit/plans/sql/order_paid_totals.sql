-- Exact paid total and document count per order and warehouse on the latest load day.
SELECT data_id, wms_name,
       CAST(sum(CASE WHEN json_valid(content) AND json_type((CASE WHEN json_valid(content) THEN content END), '$.pays') = 'ARRAY'
            THEN list_sum(list_transform(json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.pays[*].amount'),
                                         lambda x: TRY_CAST(x AS DECIMAL(18,4)))) END) AS DECIMAL(28,4)) AS paid_amt,
       count(*) AS n_docs
FROM wms_documents
WHERE data_type = 'saleOrder' AND dayid = (SELECT max(dayid) FROM wms_documents)
GROUP BY data_id, wms_name
