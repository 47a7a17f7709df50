-- File stems of each landed statement as the workbook and CSV feeds derive them.
WITH p AS (SELECT path, trim(path) AS t FROM statement_files)
SELECT path,
       split_part(regexp_extract(regexp_replace(split_part(t, '?', 1), '/+$', ''), '[^/]*$'), '_', 1) AS workbook_stem,
       split_part(regexp_extract(regexp_replace(t, '/+$', ''), '[^/]*$'), '.', 1) AS csv_stem
FROM p
