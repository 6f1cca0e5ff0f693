WITH {classified_awards}, triples AS (
  SELECT local_student_id, scholarship_name, scholarship_amount, min(class_year) AS class_year
  FROM award_exports GROUP BY local_student_id, scholarship_name, scholarship_amount
), staging AS (
  SELECT t.local_student_id, t.scholarship_name, t.scholarship_amount, a.college_id, a.categories, a.award_name,
    a.primary_aid_type, a.sub_type, a.source, t.class_year
  FROM triples t LEFT JOIN attrs a ON t.scholarship_name IS NOT DISTINCT FROM a.scholarship_name
)
SELECT college_id, count(*) AS n_awards, count(DISTINCT local_student_id) AS n_students,
  CAST(sum(scholarship_amount) AS DECIMAL(22, 2)) AS total_amount, count(DISTINCT scholarship_name) AS n_names
FROM staging WHERE college_id IS NOT NULL GROUP BY college_id
