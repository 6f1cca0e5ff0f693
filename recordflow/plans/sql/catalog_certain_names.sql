WITH {catalog_records}, distinct_records AS (
  SELECT DISTINCT scholarship_name, categories FROM records
)
SELECT scholarship_name, any_value(categories) AS categories
FROM distinct_records GROUP BY scholarship_name HAVING count(*) = 1
