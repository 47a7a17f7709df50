-- Requests without a reply and replies without a request.
SELECT msg_id, corr_id, logged_at, 'request' AS side FROM gateway_messages q
WHERE kind = 'request' AND NOT EXISTS (SELECT 1 FROM gateway_messages r WHERE r.kind = 'reply' AND r.corr_id = q.corr_id)
UNION ALL
SELECT msg_id, corr_id, logged_at, 'reply' AS side FROM gateway_messages r
WHERE kind = 'reply' AND NOT EXISTS (SELECT 1 FROM gateway_messages q WHERE q.kind = 'request' AND q.corr_id = r.corr_id)
