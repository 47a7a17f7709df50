-- Each gateway reply paired with every request of its correlation id.
WITH req AS (
  SELECT msg_id, corr_id, CASE WHEN json_valid(body) THEN body END AS j FROM gateway_messages WHERE kind = 'request'
)
SELECT r.msg_id AS reply_msg_id, q.msg_id AS request_msg_id, r.corr_id,
       json_extract_string(q.j, '$.orderNo') AS order_no,
       json_extract_string(q.j, '$.appId') AS app_id,
       json_extract_string(q.j, '$.mchId') AS mch_id,
       json_extract_string(q.j, '$.total_fee') AS total_fee,
       json_extract_string(q.j, '$.initalRequest') AS initial_request,
       r.logged_at AS reply_logged_at
FROM gateway_messages r JOIN req q ON q.corr_id = r.corr_id
WHERE r.kind = 'reply'
