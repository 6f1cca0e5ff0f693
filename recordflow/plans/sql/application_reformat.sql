SELECT export_file, line_no,
    CASE WHEN platform_student_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE platform_student_id END AS platform_student_id,
    CASE WHEN local_student_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE local_student_id END AS local_student_id,
    CASE WHEN platform_school_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE platform_school_id END AS platform_school_id,
    CASE WHEN local_school_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE local_school_id END AS local_school_id,
    CASE WHEN college_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE college_id END AS college_id,
    CASE WHEN ceeb_code IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE ceeb_code END AS ceeb_code,
    CASE WHEN application_status IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE application_status END AS application_status,
    CASE WHEN application_type IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE application_type END AS application_type,
    CASE WHEN application_results_status IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE application_results_status END AS application_results_status,
    CASE WHEN attending IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE attending END AS attending,
    CASE WHEN application_status IS NOT DISTINCT FROM 'cancelled' THEN 0 ELSE 1 END AS active_flag,
    CAST(strptime(replace(substr(export_file, length(export_file) - 18, 15), ' ', '0'), '%Y%d%m_%H%M%S') AS DATE) AS file_date
FROM application_exports
WHERE starts_with(export_file, 'landing/')
