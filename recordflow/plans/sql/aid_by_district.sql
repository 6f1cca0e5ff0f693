WITH triples AS (
  SELECT DISTINCT nullif(regexp_extract(export_file, 'finaid_([^_/]*)_', 1), '') AS district,
    local_student_id, scholarship_name, scholarship_amount
  FROM award_exports
)
SELECT district, count(*) AS n_awards, count(DISTINCT local_student_id) AS n_students,
  CAST(sum(scholarship_amount) AS DECIMAL(22, 2)) AS total_amount
FROM triples WHERE district IS NOT NULL GROUP BY district
