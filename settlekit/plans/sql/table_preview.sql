-- The ten staged rows with the smallest ids.
SELECT * FROM check_staged ORDER BY id LIMIT 10
