WITH {classified_awards}, triples AS (
  SELECT local_student_id, scholarship_name, scholarship_amount, min(class_year) AS class_year
  FROM award_exports GROUP BY local_student_id, scholarship_name, scholarship_amount
), staging AS (
  SELECT t.local_student_id, t.scholarship_name, t.scholarship_amount, a.college_id, a.categories, a.award_name,
    a.primary_aid_type, a.sub_type, a.source, t.class_year
  FROM triples t LEFT JOIN attrs a ON t.scholarship_name IS NOT DISTINCT FROM a.scholarship_name
)
SELECT local_student_id, count(*) AS n_awards, CAST(sum(scholarship_amount) AS DECIMAL(22, 2)) AS total_amount,
  CAST(coalesce(sum(scholarship_amount) FILTER (WHERE primary_aid_type = 'Scholarship'), 0) AS DECIMAL(22, 2)) AS scholarship_amount,
  CAST(coalesce(sum(scholarship_amount) FILTER (WHERE primary_aid_type = 'Grant'), 0) AS DECIMAL(22, 2)) AS grant_amount,
  CAST(coalesce(sum(scholarship_amount) FILTER (WHERE primary_aid_type = 'Loan'), 0) AS DECIMAL(22, 2)) AS loan_amount,
  CAST(coalesce(sum(scholarship_amount) FILTER (WHERE primary_aid_type = 'Work Study'), 0) AS DECIMAL(22, 2)) AS work_study_amount
FROM staging GROUP BY local_student_id
