WITH rows AS (
  SELECT local_student_id, scholarship_name, scholarship_amount, strptime(replace(substr(export_file, length(export_file) - 18, 15), ' ', '0'), '%Y%d%m_%H%M%S') AS stamp, line_no
  FROM award_exports
  WHERE local_student_id IS NOT NULL AND scholarship_name IS NOT NULL AND scholarship_amount IS NOT NULL
)
SELECT local_student_id, scholarship_name, count(DISTINCT scholarship_amount) AS n_amounts,
  arg_min(scholarship_amount, (stamp, line_no)) AS first_amount,
  arg_max(scholarship_amount, (stamp, line_no)) AS last_amount,
  min(scholarship_amount) AS min_amount, max(scholarship_amount) AS max_amount
FROM rows GROUP BY local_student_id, scholarship_name HAVING count(DISTINCT scholarship_amount) >= 2
