SELECT export_file, line_no,
  right(regexp_extract(export_file, '([^/]*)/[^/]*$', 1), 7) AS period, platform_student_id, local_student_id, platform_school_id, local_school_id, college_id, ceeb_code, application_status, application_type, application_results_status, attending
FROM application_exports
WHERE starts_with(export_file, 'archive/') AND NOT regexp_matches(export_file, '(^|/)[^/]*_MACOSX/')
