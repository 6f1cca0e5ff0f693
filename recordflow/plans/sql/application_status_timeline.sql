WITH {staged_applications}, ordered AS (
  SELECT local_student_id, college_id, export_file, stamp, application_status, application_results_status,
    lag(application_status) OVER w AS prev_status,
    lag(application_results_status) OVER w AS prev_result,
    row_number() OVER w AS pos
  FROM staged
  WHERE local_student_id IS NOT NULL AND college_id IS NOT NULL
  WINDOW w AS (PARTITION BY local_student_id, college_id ORDER BY stamp, export_file)
)
SELECT local_student_id, college_id, export_file, stamp, application_status, application_results_status,
  prev_status, prev_result
FROM ordered
WHERE pos = 1 OR application_status IS DISTINCT FROM prev_status
   OR application_results_status IS DISTINCT FROM prev_result
