-- All raw rows of the latest load day.
SELECT * FROM wms_documents WHERE dayid = (SELECT max(dayid) FROM wms_documents)
