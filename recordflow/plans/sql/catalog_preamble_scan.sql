WITH {catalog_records}
SELECT * FROM records
