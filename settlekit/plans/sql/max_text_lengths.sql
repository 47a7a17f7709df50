-- Longest value and NULL count of each text column of the raw documents.
SELECT 'data_id' AS column_name, CAST(max(length(data_id)) AS INTEGER) AS max_length, CAST(count(*) - count(data_id) AS BIGINT) AS n_null FROM wms_documents
UNION ALL
SELECT 'wms_name' AS column_name, CAST(max(length(wms_name)) AS INTEGER) AS max_length, CAST(count(*) - count(wms_name) AS BIGINT) AS n_null FROM wms_documents
UNION ALL
SELECT 'content' AS column_name, CAST(max(length(content)) AS INTEGER) AS max_length, CAST(count(*) - count(content) AS BIGINT) AS n_null FROM wms_documents
UNION ALL
SELECT 'create_time' AS column_name, CAST(max(length(create_time)) AS INTEGER) AS max_length, CAST(count(*) - count(create_time) AS BIGINT) AS n_null FROM wms_documents
UNION ALL
SELECT 'edit_time' AS column_name, CAST(max(length(edit_time)) AS INTEGER) AS max_length, CAST(count(*) - count(edit_time) AS BIGINT) AS n_null FROM wms_documents
UNION ALL
SELECT 'data_type' AS column_name, CAST(max(length(data_type)) AS INTEGER) AS max_length, CAST(count(*) - count(data_type) AS BIGINT) AS n_null FROM wms_documents
UNION ALL
SELECT 'dayid' AS column_name, CAST(max(length(dayid)) AS INTEGER) AS max_length, CAST(count(*) - count(dayid) AS BIGINT) AS n_null FROM wms_documents
