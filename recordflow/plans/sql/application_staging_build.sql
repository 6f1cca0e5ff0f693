WITH {staged_applications}
SELECT export_file, line_no, row_id, platform_student_id, local_student_id, platform_school_id, local_school_id, college_id, ceeb_code, application_status, application_type, application_results_status, attending, active_flag, file_date, rejected FROM staged
