WITH {catalog_records}
SELECT scholarship_name, count(*) AS n_rows, count(DISTINCT local_student_id) AS n_students,
  CAST(sum(scholarship_amount) AS DECIMAL(22, 2)) AS total_amount
FROM award_exports a
WHERE scholarship_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM records r WHERE r.scholarship_name = a.scholarship_name)
GROUP BY scholarship_name
