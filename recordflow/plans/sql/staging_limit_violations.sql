WITH {staged_applications}, cells AS (
  SELECT export_file, line_no, 'platform_student_id' AS column_name, platform_student_id AS value, CAST(length(platform_student_id) AS INTEGER) AS length, 15 AS lim FROM staged
  UNION ALL
  SELECT export_file, line_no, 'local_student_id' AS column_name, local_student_id AS value, CAST(length(local_student_id) AS INTEGER) AS length, 10 AS lim FROM staged
  UNION ALL
  SELECT export_file, line_no, 'platform_school_id' AS column_name, platform_school_id AS value, CAST(length(platform_school_id) AS INTEGER) AS length, 15 AS lim FROM staged
  UNION ALL
  SELECT export_file, line_no, 'local_school_id' AS column_name, local_school_id AS value, CAST(length(local_school_id) AS INTEGER) AS length, 10 AS lim FROM staged
  UNION ALL
  SELECT export_file, line_no, 'college_id' AS column_name, college_id AS value, CAST(length(college_id) AS INTEGER) AS length, 20 AS lim FROM staged
  UNION ALL
  SELECT export_file, line_no, 'ceeb_code' AS column_name, ceeb_code AS value, CAST(length(ceeb_code) AS INTEGER) AS length, 8 AS lim FROM staged
  UNION ALL
  SELECT export_file, line_no, 'application_status' AS column_name, application_status AS value, CAST(length(application_status) AS INTEGER) AS length, 50 AS lim FROM staged
  UNION ALL
  SELECT export_file, line_no, 'application_type' AS column_name, application_type AS value, CAST(length(application_type) AS INTEGER) AS length, 10 AS lim FROM staged
  UNION ALL
  SELECT export_file, line_no, 'application_results_status' AS column_name, application_results_status AS value, CAST(length(application_results_status) AS INTEGER) AS length, 50 AS lim FROM staged
  UNION ALL
  SELECT export_file, line_no, 'attending' AS column_name, attending AS value, CAST(length(attending) AS INTEGER) AS length, 50 AS lim FROM staged
)
SELECT export_file, line_no, column_name, value, length FROM cells WHERE length > lim
