-- Spans of equal status per order, from its versions in edit order.
WITH versions AS (
  SELECT DISTINCT data_id, wms_name, edit_time, dayid, content,
         json_extract_string((CASE WHEN json_valid(content) THEN content END), '$.status') AS status
  FROM wms_documents
  WHERE data_type = 'saleOrder' AND coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false)
),
placed AS (
  SELECT *, row_number() OVER w AS place, lag(lower(status)) OVER w AS before
  FROM versions
  WINDOW w AS (PARTITION BY data_id, wms_name ORDER BY edit_time NULLS FIRST, dayid NULLS FIRST, content)
),
starts AS (SELECT * FROM placed WHERE place = 1 OR lower(status) IS DISTINCT FROM before)
SELECT data_id, wms_name, CAST(row_number() OVER v AS INTEGER) AS span_no, status,
       coalesce(CASE lower(status) WHEN 'waitpay' THEN '待付款' WHEN 'delivering' THEN '发货中' WHEN 'merged' THEN '被合并' WHEN 'question' THEN '异常' WHEN 'split' THEN '被拆分' WHEN 'waitoutersent' THEN '等供销商|外仓发货' WHEN 'waitconfirm' THEN '已付款待审核' WHEN 'waitfconfirm' THEN '已客审待财审' WHEN 'sent' THEN '已发货' WHEN 'cancelled' THEN '取消' END, status) AS label,
       edit_time AS valid_from, lead(edit_time) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY data_id, wms_name ORDER BY place)
