-- Daily requests, answers, successes and waits per merchant.
WITH asked AS (
  SELECT row_number() OVER () AS n, corr_id, logged_at, CAST(logged_at AS DATE) AS day,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.mchId') END END AS mch_id
  FROM gateway_messages WHERE kind = 'request'
),
answers AS (
  SELECT corr_id, logged_at,
         regexp_matches(body, '^\s*(<\?xml[^>]*\?>\s*)?<xml[\s/>]') AND regexp_matches(body, '</xml>\s*$')
         AND regexp_matches(body, '<return_code>(<!\[CDATA\[)?SUCCESS(\]\]>)?</return_code>')
         AND regexp_matches(body, '<result_code>(<!\[CDATA\[)?SUCCESS(\]\]>)?</result_code>') AS good
  FROM gateway_messages WHERE kind = 'reply'
),
waits AS (
  SELECT a.n, a.day, a.mch_id, (epoch_us(min(r.logged_at)) - epoch_us(a.logged_at)) // 1000 AS ms, coalesce(bool_or(r.good), false) AS good
  FROM asked a LEFT JOIN answers r ON r.corr_id = a.corr_id AND r.logged_at >= a.logged_at
  GROUP BY a.n, a.day, a.mch_id, a.logged_at
)
SELECT day, mch_id, count(*) AS n_requests, count(ms) AS n_answered, count(*) FILTER (WHERE good) AS n_succeeded,
       quantile_disc(ms, 0.5) AS median_ms, quantile_disc(ms, 0.95) AS p95_ms
FROM waits GROUP BY day, mch_id
