WITH {catalog_records}, first_category AS (
  SELECT scholarship_name,
    arg_min(categories, (export_file, line_no)) FILTER (WHERE categories IS NOT NULL) AS categories,
    count(*) AS n_records
  FROM records
  GROUP BY scholarship_name
)
SELECT a.export_file, a.line_no, a.local_student_id, a.scholarship_name, a.scholarship_amount, f.categories
FROM award_exports a LEFT JOIN first_category f ON a.scholarship_name IS NOT DISTINCT FROM f.scholarship_name
