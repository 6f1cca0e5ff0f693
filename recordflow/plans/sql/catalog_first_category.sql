WITH {catalog_records}, first_category AS (
  SELECT scholarship_name,
    arg_min(categories, (export_file, line_no)) FILTER (WHERE categories IS NOT NULL) AS categories,
    count(*) AS n_records
  FROM records
  GROUP BY scholarship_name
)
SELECT * FROM first_category
