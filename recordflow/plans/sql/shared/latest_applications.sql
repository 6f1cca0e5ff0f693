pairs AS (
  SELECT * FROM staged WHERE local_student_id IS NOT NULL AND college_id IS NOT NULL
), latest AS (
  SELECT *,
    row_number() OVER (PARTITION BY local_student_id, college_id ORDER BY stamp DESC, export_file DESC) AS pos,
    count(*) OVER (PARTITION BY local_student_id, college_id) AS n_files
  FROM pairs
), latest_state AS (
  SELECT local_student_id, college_id, platform_student_id, ceeb_code, application_status, application_type,
    application_results_status, attending, active_flag, class_year, export_file AS last_file, n_files
  FROM latest WHERE pos = 1
)
