-- Replies per merchant and code pair.
WITH replies AS (
  SELECT msg_id, corr_id, body,
         CASE WHEN body IS NULL OR trim(body) = '' THEN 'blank message'
              WHEN NOT regexp_matches(body, '^\s*(<\?xml[^>]*\?>\s*)?<xml[\s/>]') THEN 'root element is not <xml>'
              WHEN NOT regexp_matches(body, '(</xml>|<xml[^<>]*/>)\s*$') THEN 'malformed XML'
         END AS error
  FROM gateway_messages WHERE kind = 'reply'
),
parsed AS (
  SELECT msg_id, corr_id,
         CASE WHEN error IS NULL THEN coalesce(CASE WHEN regexp_matches(body, '<code_url>') THEN coalesce(nullif(regexp_extract(body, '<code_url><!\[CDATA\[(.*?)\]\]></code_url>', 1), ''), regexp_extract(body, '<code_url>([^<]*)</code_url>', 1)) END, '') END AS code_url, CASE WHEN error IS NULL THEN coalesce(CASE WHEN regexp_matches(body, '<prepay_id>') THEN coalesce(nullif(regexp_extract(body, '<prepay_id><!\[CDATA\[(.*?)\]\]></prepay_id>', 1), ''), regexp_extract(body, '<prepay_id>([^<]*)</prepay_id>', 1)) END, '') END AS prepay_id, CASE WHEN error IS NULL THEN coalesce(CASE WHEN regexp_matches(body, '<mch_id>') THEN coalesce(nullif(regexp_extract(body, '<mch_id><!\[CDATA\[(.*?)\]\]></mch_id>', 1), ''), regexp_extract(body, '<mch_id>([^<]*)</mch_id>', 1)) END, '') END AS mch_id, CASE WHEN error IS NULL THEN coalesce(CASE WHEN regexp_matches(body, '<return_code>') THEN coalesce(nullif(regexp_extract(body, '<return_code><!\[CDATA\[(.*?)\]\]></return_code>', 1), ''), regexp_extract(body, '<return_code>([^<]*)</return_code>', 1)) END, '') END AS return_code, CASE WHEN error IS NULL THEN coalesce(CASE WHEN regexp_matches(body, '<result_code>') THEN coalesce(nullif(regexp_extract(body, '<result_code><!\[CDATA\[(.*?)\]\]></result_code>', 1), ''), regexp_extract(body, '<result_code>([^<]*)</result_code>', 1)) END, '') END AS result_code,
         CASE WHEN error IS NULL THEN coalesce(CASE WHEN regexp_matches(body, '<return_msg>') THEN coalesce(nullif(regexp_extract(body, '<return_msg><!\[CDATA\[(.*?)\]\]></return_msg>', 1), ''), regexp_extract(body, '<return_msg>([^<]*)</return_msg>', 1)) END, '') END AS return_msg,
         error
  FROM replies
),
f AS (SELECT msg_id, corr_id, code_url, prepay_id, mch_id, return_code, result_code,
       CASE WHEN error IS NULL THEN return_code || '_' || result_code END AS codes,
       return_msg, error
FROM parsed)
SELECT mch_id, codes, count(*) AS n FROM f GROUP BY mch_id, codes
