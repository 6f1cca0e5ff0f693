WITH {staged_applications}, counted AS (
  SELECT export_file, local_student_id, college_id, count(*) AS n_rows,
    count(*) FILTER (WHERE active_flag = 0) AS n_cancelled
  FROM flagged GROUP BY export_file, local_student_id, college_id HAVING count(*) >= 2
)
SELECT c.export_file, c.local_student_id, c.college_id, c.n_rows, c.n_cancelled, k.line_no AS kept_line_no
FROM counted c JOIN kept k
  ON k.export_file = c.export_file
 AND k.local_student_id IS NOT DISTINCT FROM c.local_student_id
 AND k.college_id IS NOT DISTINCT FROM c.college_id
