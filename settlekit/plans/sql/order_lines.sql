-- Daily order lines of the latest load day: header, decoded statuses, flags, items, paid total.
WITH day AS (SELECT max(dayid) AS d FROM wms_documents),
docs AS (
  SELECT data_id, wms_name, create_time, edit_time, content, (CASE WHEN json_valid(content) THEN content END) AS j
  FROM wms_documents
  WHERE data_type = 'saleOrder' AND dayid = (SELECT d FROM day)
),
totals AS (
  SELECT data_id, wms_name,
         CAST(sum(CASE WHEN json_type(j, '$.pays') = 'ARRAY'
                       THEN list_sum(list_transform(json_extract_string(j, '$.pays[*].amount'),
                                                    lambda x: TRY_CAST(x AS DECIMAL(18,4)))) END)
              AS DECIMAL(28,4)) AS paid_amt
  FROM docs GROUP BY data_id, wms_name
),
dim AS (
  SELECT DISTINCT sku_id, sku_type FROM (
    SELECT sku_id, 'combine' AS sku_type FROM erp_combo_skus WHERE dayid = (SELECT d FROM day)
    UNION ALL
    SELECT sku_id, sku_type FROM erp_item_skus WHERE dayid = (SELECT d FROM day)
  ) t
),
with_items AS (
  SELECT *, json_extract(j, '$.items') AS items FROM docs
  WHERE coalesce(json_type(j) = 'OBJECT', false) AND json_type(j, '$.items') = 'ARRAY'
),
lines AS (
  SELECT data_id, wms_name, create_time, edit_time, j,
         unnest(json_extract(items, '$[*]')) AS item
  FROM with_items WHERE json_array_length(items) > 0
  UNION ALL
  SELECT data_id, wms_name, create_time, edit_time, j, CAST(NULL AS JSON) AS item
  FROM with_items WHERE json_array_length(items) = 0
)
SELECT l.data_id, l.wms_name,
       CASE WHEN lower(json_extract_string(j, '$.is_cod')) = 'true' THEN 1 ELSE 0 END AS is_cod,
       json_extract_string(j, '$.l_id') AS l_id,
       CASE WHEN regexp_full_match(trim(replace(json_extract_string(j, '$.send_date'), '/', '-'), ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?') AND coalesce(TRY_CAST(split_part(split_part(trim(replace(json_extract_string(j, '$.send_date'), '/', '-'), ' '), ' ', 2), ':', 1) AS INTEGER), 0) < 24 THEN strftime(TRY_CAST(trim(replace(json_extract_string(j, '$.send_date'), '/', '-'), ' ') AS TIMESTAMP), '%Y%m%d%H%M%S') END AS send_date,
       CASE WHEN regexp_full_match(trim(replace(json_extract_string(j, '$.pay_date'), '/', '-'), ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?') AND coalesce(TRY_CAST(split_part(split_part(trim(replace(json_extract_string(j, '$.pay_date'), '/', '-'), ' '), ' ', 2), ':', 1) AS INTEGER), 0) < 24 THEN strftime(TRY_CAST(trim(replace(json_extract_string(j, '$.pay_date'), '/', '-'), ' ') AS TIMESTAMP), '%Y%m%d%H%M%S') END AS pay_date,
       json_extract_string(j, '$.freight') AS freight,
       json_extract_string(j, '$.receiver_city') AS receiver_city,
       json_extract_string(j, '$.receiver_state') AS receiver_state,
       json_extract_string(j, '$.receiver_town') AS receiver_town,
       json_extract_string(j, '$.receiver_name') AS receiver_name,
       json_extract_string(j, '$.receiver_mobile') AS receiver_mobile,
       json_extract_string(j, '$.wms_co_id') AS wms_co_id,
       json_extract_string(j, '$.logistics_company') AS logistics_company,
       json_extract_string(j, '$.free_amount') AS free_amount,
       json_extract_string(j, '$.shop_id') AS shop_id,
       json_extract_string(j, '$.shop_name') AS shop_name,
       json_extract_string(j, '$.question_type') AS question_type,
       json_extract_string(j, '$.outer_pay_id') AS outer_pay_id,
       json_extract_string(j, '$.so_id') AS so_id,
       json_extract_string(j, '$.type') AS type,
       json_extract_string(j, '$.order_from') AS order_from,
       CASE WHEN json_extract_string(j, '$.status') IS NULL THEN NULL ELSE coalesce(CASE lower(json_extract_string(j, '$.status')) WHEN 'waitpay' THEN '待付款' WHEN 'delivering' THEN '发货中' WHEN 'merged' THEN '被合并' WHEN 'question' THEN '异常' WHEN 'split' THEN '被拆分' WHEN 'waitoutersent' THEN '等供销商|外仓发货' WHEN 'waitconfirm' THEN '已付款待审核' WHEN 'waitfconfirm' THEN '已客审待财审' WHEN 'sent' THEN '已发货' WHEN 'cancelled' THEN '取消' END, json_extract_string(j, '$.status')) END AS status,
       json_extract_string(j, '$.pay_amount') AS pay_amount,
       json_extract_string(j, '$.shop_buyer_id') AS shop_buyer_id,
       json_extract_string(j, '$.open_id') AS open_id,
       CASE WHEN json_extract_string(j, '$.shop_status') IS NULL THEN NULL ELSE coalesce(CASE lower(json_extract_string(j, '$.shop_status')) WHEN 'wait_buyer_pay' THEN '等待买家付款' WHEN 'wait_seller_send_goods' THEN '等待卖家发货' WHEN 'wait_buyer_confirm_goods' THEN '等待买家确认收货' WHEN 'trade_finished' THEN '交易成功' WHEN 'trade_closed' THEN '付款后交易关闭' WHEN 'trade_closed_by_taobao' THEN '付款前交易关闭' END, json_extract_string(j, '$.shop_status')) END AS shop_status,
       CASE WHEN regexp_full_match(trim(replace(json_extract_string(j, '$.order_date'), '/', '-'), ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?') AND coalesce(TRY_CAST(split_part(split_part(trim(replace(json_extract_string(j, '$.order_date'), '/', '-'), ' '), ' ', 2), ':', 1) AS INTEGER), 0) < 24 THEN strftime(TRY_CAST(trim(replace(json_extract_string(j, '$.order_date'), '/', '-'), ' ') AS TIMESTAMP), '%Y%m%d%H%M%S') END AS order_date,
       json_extract_string(j, '$.question_desc') AS question_desc,
       json_extract_string(j, '$.o_id') AS o_id,
       json_extract_string(j, '$.co_id') AS co_id,
       json_extract_string(j, '$.drp_co_id_from') AS drp_co_id_from,
       json_extract_string(j, '$.labels') AS labels,
       json_extract_string(j, '$.paid_amount') AS paid_amount,
       json_extract_string(j, '$.currency') AS currency,
       json_extract_string(j, '$.buyer_message') AS buyer_message,
       json_extract_string(j, '$.lc_id') AS lc_id,
       json_extract_string(j, '$.invoice_title') AS invoice_title,
       json_extract_string(j, '$.invoice_type') AS invoice_type,
       json_extract_string(j, '$.buyer_tax_no') AS buyer_tax_no,
       json_extract_string(j, '$.creator_name') AS creator_name,
       CASE WHEN regexp_full_match(trim(replace(json_extract_string(j, '$.plan_delivery_date'), '/', '-'), ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?') AND coalesce(TRY_CAST(split_part(split_part(trim(replace(json_extract_string(j, '$.plan_delivery_date'), '/', '-'), ' '), ' ', 2), ':', 1) AS INTEGER), 0) < 24 THEN strftime(TRY_CAST(trim(replace(json_extract_string(j, '$.plan_delivery_date'), '/', '-'), ' ') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') END AS plan_delivery_date,
       json_extract_string(j, '$.node') AS node,
       json_extract_string(j, '$.drp_co_id_to') AS drp_co_id_to,
       json_extract_string(j, '$.f_freight') AS f_freight,
       json_extract_string(j, '$.shop_site') AS shop_site,
       json_extract_string(j, '$.un_lid') AS un_lid,
       CASE WHEN regexp_full_match(trim(replace(json_extract_string(j, '$.end_time'), '/', '-'), ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?') AND coalesce(TRY_CAST(split_part(split_part(trim(replace(json_extract_string(j, '$.end_time'), '/', '-'), ' '), ' ', 2), ':', 1) AS INTEGER), 0) < 24 THEN strftime(TRY_CAST(trim(replace(json_extract_string(j, '$.end_time'), '/', '-'), ' ') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') END AS end_time,
       json_extract_string(j, '$.receiver_country') AS receiver_country,
       json_extract_string(j, '$.receiver_zip') AS receiver_zip,
       json_extract_string(j, '$.seller_flag') AS seller_flag,
       json_extract_string(j, '$.receiver_email') AS receiver_email,
       json_extract_string(j, '$.referrer_id') AS referrer_id,
       json_extract_string(j, '$.referrer_name') AS referrer_name,
       json_extract_string(j, '$.skus') AS skus,
       json_extract_string(j, '$.f_weight') AS f_weight,
       json_extract_string(j, '$.weight') AS weight,
       json_extract_string(j, '$.buyer_id') AS buyer_id,
       json_extract_string(j, '$.buyer_paid_amount') AS buyer_paid_amount,
       json_extract_string(j, '$.seller_income_amount') AS seller_income_amount,
       json_extract_string(j, '$.chosen_channel') AS chosen_channel,
       CASE WHEN regexp_full_match(trim(replace(json_extract_string(j, '$.created'), '/', '-'), ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?') AND coalesce(TRY_CAST(split_part(split_part(trim(replace(json_extract_string(j, '$.created'), '/', '-'), ' '), ' ', 2), ':', 1) AS INTEGER), 0) < 24 THEN strftime(TRY_CAST(trim(replace(json_extract_string(j, '$.created'), '/', '-'), ' ') AS TIMESTAMP), '%Y%m%d%H%M%S') END AS created,
       CASE WHEN regexp_full_match(trim(replace(json_extract_string(j, '$.modified'), '/', '-'), ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?') AND coalesce(TRY_CAST(split_part(split_part(trim(replace(json_extract_string(j, '$.modified'), '/', '-'), ' '), ' ', 2), ':', 1) AS INTEGER), 0) < 24 THEN strftime(TRY_CAST(trim(replace(json_extract_string(j, '$.modified'), '/', '-'), ' ') AS TIMESTAMP), '%Y%m%d%H%M%S') END AS modified,
       CASE WHEN lower(json_extract_string(item, '$.is_gift')) IN ('true', '是') THEN 1 ELSE 0 END AS is_gift,
       json_extract_string(item, '$.sku_id') AS sku_id,
       json_extract_string(item, '$.name') AS name,
       CASE WHEN json_extract_string(item, '$.refund_status') IS NULL THEN NULL ELSE coalesce(CASE lower(json_extract_string(item, '$.refund_status')) WHEN 'none' THEN '未申请' WHEN 'waiting' THEN '退款中' WHEN 'success' THEN '退款成功' WHEN 'closed' THEN '退款关闭' END, json_extract_string(item, '$.refund_status')) END AS refund_status,
       json_extract_string(item, '$.refund_id') AS refund_id,
       json_extract_string(item, '$.price') AS price,
       json_extract_string(item, '$.outer_oi_id') AS outer_oi_id,
       json_extract_string(item, '$.item_status') AS item_status,
       json_extract_string(item, '$.i_id') AS i_id,
       json_extract_string(item, '$.properties_value') AS properties_value,
       json_extract_string(item, '$.oi_id') AS oi_id,
       json_extract_string(item, '$.amount') AS amount,
       json_extract_string(item, '$.shop_sku_id') AS shop_sku_id,
       json_extract_string(item, '$.raw_so_id') AS raw_so_id,
       json_extract_string(item, '$.qty') AS qty,
       CASE WHEN lower(json_extract_string(item, '$.is_presale')) = 'true' THEN 1 WHEN lower(json_extract_string(item, '$.is_presale')) = 'false' THEN 0 ELSE TRY_CAST(json_extract_string(item, '$.is_presale') AS INTEGER) END AS is_presale,
       json_extract_string(item, '$.base_price') AS base_price,
       json_extract_string(item, '$.pic') AS pic,
       coalesce(json_extract_string(item, '$.sku_type'), dim.sku_type) AS sku_type,
       json_extract_string(item, '$.shop_i_id') AS shop_i_id,
       json_extract_string(item, '$.buyer_paid_amount') AS sub_buyer_paid_amount,
       json_extract_string(item, '$.seller_income_amount') AS sub_seller_income_amount,
       json_extract_string(item, '$.referrer_id') AS sub_referrer_id,
       t.paid_amt,
       l.create_time AS api_created_time,
       l.edit_time AS api_edit_time,
       (SELECT d FROM day) AS dayid
FROM lines l
LEFT JOIN totals t ON t.data_id = l.data_id AND t.wms_name = l.wms_name
LEFT JOIN dim ON dim.sku_id = json_extract_string(l.item, '$.sku_id')
