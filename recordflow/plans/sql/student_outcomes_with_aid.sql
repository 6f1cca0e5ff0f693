WITH {classified_awards}, triples AS (
  SELECT local_student_id, scholarship_name, scholarship_amount, min(class_year) AS class_year
  FROM award_exports GROUP BY local_student_id, scholarship_name, scholarship_amount
), staging AS (
  SELECT t.local_student_id, t.scholarship_name, t.scholarship_amount, a.college_id, a.categories, a.award_name,
    a.primary_aid_type, a.sub_type, a.source, t.class_year
  FROM triples t LEFT JOIN attrs a ON t.scholarship_name IS NOT DISTINCT FROM a.scholarship_name
), {staged_applications}, {latest_applications}, apps AS (
  SELECT local_student_id, count(*) AS n_applications,
    count(*) FILTER (WHERE lower(trim(application_results_status)) = 'accepted') AS n_accepted,
    min(college_id) FILTER (WHERE lower(trim(attending)) = 'yes') AS attending_college
  FROM latest_state GROUP BY local_student_id
), aid AS (
  SELECT local_student_id, CAST(sum(scholarship_amount) AS DECIMAL(22, 2)) AS total_aid
  FROM staging WHERE local_student_id IS NOT NULL GROUP BY local_student_id
)
SELECT coalesce(a.local_student_id, d.local_student_id) AS local_student_id,
  coalesce(a.n_applications, 0) AS n_applications, coalesce(a.n_accepted, 0) AS n_accepted,
  a.attending_college, d.total_aid
FROM apps a FULL OUTER JOIN aid d ON a.local_student_id = d.local_student_id
