-- Connections between applications: an endpoint belongs to the pods that listen on it, else to all pods with its address.
WITH fields AS (
  SELECT pod, regexp_replace(pod, '-k8s.*$', '') AS app,
         regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM socket_lines
),
sockets AS (
  SELECT pod, app, f[5] AS remote, f[6] AS state, f[7] AS process,
         regexp_extract(f[4], '^(.*):([^:]*)$', 1) AS local_host, try_cast(regexp_extract(f[4], '^(.*):([^:]*)$', 2) AS INTEGER) AS local_port,
         regexp_extract(f[5], '^(.*):([^:]*)$', 1) AS remote_host, try_cast(regexp_extract(f[5], '^(.*):([^:]*)$', 2) AS INTEGER) AS remote_port
  FROM fields
),
hosts AS (
  SELECT DISTINCT pod, app, local_host AS host FROM sockets
  WHERE regexp_full_match(local_host, '[0-9]+(\.[0-9]+){3}') AND local_host <> '0.0.0.0' AND local_host NOT LIKE '127.%'
),
exact AS (
  SELECT host, local_port AS port, string_agg(DISTINCT hosts.app, ',' ORDER BY hosts.app) AS apps
  FROM hosts JOIN sockets USING (pod) WHERE state = 'LISTEN' AND local_port IS NOT NULL GROUP BY ALL
),
whole AS (SELECT host, string_agg(DISTINCT app, ',' ORDER BY app) AS apps FROM hosts GROUP BY host)
SELECT app, coalesce(exact.apps, whole.apps) AS peer, count(DISTINCT pod) AS n_pods, count(*) AS n_connections,
       count(*) FILTER (WHERE state = 'SYN_SENT') AS n_unanswered
FROM sockets
LEFT JOIN exact ON exact.host = remote_host AND exact.port = remote_port
LEFT JOIN whole ON whole.host = remote_host
WHERE regexp_matches(local_host, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') AND NOT starts_with(remote, '0.0.0.0:') AND regexp_matches(process, 'java$')
GROUP BY ALL
