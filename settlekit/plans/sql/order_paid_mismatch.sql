-- Latest documents whose header paid_amount differs from the sum of their payments.
WITH latest AS (
  SELECT data_id, wms_name, content FROM (
    SELECT *, row_number() OVER (PARTITION BY data_id, wms_name
                                 ORDER BY edit_time DESC, dayid DESC, content DESC, create_time DESC) AS rn
    FROM wms_documents WHERE data_type = 'saleOrder'
  ) t WHERE rn = 1 AND coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false)
),
sides AS (
  SELECT data_id, wms_name,
         TRY_CAST(json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.paid_amount') AS DECIMAL(18,4)) AS paid_amount,
         CAST(CASE WHEN json_valid(content) AND json_type((CASE WHEN json_valid(content) THEN content END), '$.pays') = 'ARRAY'
            THEN list_sum(list_transform(json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.pays[*].amount'),
                                         lambda x: TRY_CAST(x AS DECIMAL(18,4)))) END AS DECIMAL(28,4)) AS paid_sum
  FROM latest
)
SELECT data_id, wms_name, paid_amount, paid_sum,
       CAST(paid_sum - paid_amount AS DECIMAL(29,4)) AS diff
FROM sides
WHERE paid_amount IS DISTINCT FROM paid_sum
