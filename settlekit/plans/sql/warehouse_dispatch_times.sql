-- Seconds from payment to dispatch per warehouse and day of payment, over current orders.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY data_id, wms_name
                                 ORDER BY edit_time DESC NULLS LAST, dayid DESC NULLS LAST, content DESC NULLS LAST) AS rn
    FROM wms_documents WHERE data_type = 'saleOrder') t
  WHERE rn = 1 AND coalesce(json_type((CASE WHEN json_valid(content) THEN content END)) = 'OBJECT', false)
),
texts AS (
  SELECT wms_name, trim(replace(json_extract_string(content, '$.pay_date'), '/', '-'), ' ') AS p,
         trim(replace(json_extract_string(content, '$.send_date'), '/', '-'), ' ') AS s
  FROM latest
  WHERE coalesce(lower(json_extract_string(content, '$.status')) NOT IN ('cancelled', 'merged', 'split'), true)
),
times AS (
  SELECT wms_name,
    CASE WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
              AND coalesce(TRY_CAST(split_part(split_part(p, ' ', 2), ':', 1) AS INTEGER), 0) < 24 THEN TRY_CAST(p AS TIMESTAMP) END AS paid_at,
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
              AND coalesce(TRY_CAST(split_part(split_part(s, ' ', 2), ':', 1) AS INTEGER), 0) < 24 THEN TRY_CAST(s AS TIMESTAMP) END AS sent_at
  FROM texts
),
waits AS (
  SELECT wms_name, CAST(paid_at AS DATE) AS day, greatest(0, CAST(epoch(sent_at) - epoch(paid_at) AS BIGINT)) AS wait, sent_at IS NOT NULL AS sent
  FROM times WHERE paid_at IS NOT NULL
),
ranked AS (
  SELECT *, CASE WHEN sent THEN count(*) FILTER (WHERE sent) OVER (PARTITION BY wms_name, day ORDER BY wait) END AS upto,
         count(*) FILTER (WHERE sent) OVER (PARTITION BY wms_name, day) AS total
  FROM waits
)
SELECT wms_name, day, count(*) AS n_paid, count(*) FILTER (WHERE sent) AS n_sent,
       min(wait) FILTER (WHERE sent AND 100 * upto >= 50 * total) AS median_s,
       min(wait) FILTER (WHERE sent AND 100 * upto >= 95 * total) AS p95_s
FROM ranked GROUP BY wms_name, day
