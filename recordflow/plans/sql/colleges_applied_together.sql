WITH {staged_applications}, {latest_applications}, applied AS (
  SELECT local_student_id, college_id FROM latest_state WHERE active_flag = 1
), applicants AS (
  SELECT college_id, count(*) AS n_applicants FROM applied GROUP BY college_id
), pairs_of_colleges AS (
  SELECT a.college_id, b.college_id AS other_college_id, count(*) AS n_common
  FROM applied a JOIN applied b ON a.local_student_id = b.local_student_id AND a.college_id <> b.college_id
  GROUP BY a.college_id, b.college_id
)
SELECT *, n_common / n_applicants AS share FROM pairs_of_colleges JOIN applicants USING (college_id)
