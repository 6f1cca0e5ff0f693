SELECT 'platform_student_id' AS column_name, platform_student_id AS token, count(*) AS n FROM application_exports
WHERE platform_student_id IS NULL OR platform_student_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') GROUP BY platform_student_id
UNION ALL
SELECT 'local_student_id' AS column_name, local_student_id AS token, count(*) AS n FROM application_exports
WHERE local_student_id IS NULL OR local_student_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') GROUP BY local_student_id
UNION ALL
SELECT 'platform_school_id' AS column_name, platform_school_id AS token, count(*) AS n FROM application_exports
WHERE platform_school_id IS NULL OR platform_school_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') GROUP BY platform_school_id
UNION ALL
SELECT 'local_school_id' AS column_name, local_school_id AS token, count(*) AS n FROM application_exports
WHERE local_school_id IS NULL OR local_school_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') GROUP BY local_school_id
UNION ALL
SELECT 'college_id' AS column_name, college_id AS token, count(*) AS n FROM application_exports
WHERE college_id IS NULL OR college_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') GROUP BY college_id
UNION ALL
SELECT 'ceeb_code' AS column_name, ceeb_code AS token, count(*) AS n FROM application_exports
WHERE ceeb_code IS NULL OR ceeb_code IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') GROUP BY ceeb_code
UNION ALL
SELECT 'application_status' AS column_name, application_status AS token, count(*) AS n FROM application_exports
WHERE application_status IS NULL OR application_status IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') GROUP BY application_status
UNION ALL
SELECT 'application_type' AS column_name, application_type AS token, count(*) AS n FROM application_exports
WHERE application_type IS NULL OR application_type IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') GROUP BY application_type
UNION ALL
SELECT 'application_results_status' AS column_name, application_results_status AS token, count(*) AS n FROM application_exports
WHERE application_results_status IS NULL OR application_results_status IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') GROUP BY application_results_status
UNION ALL
SELECT 'attending' AS column_name, attending AS token, count(*) AS n FROM application_exports
WHERE attending IS NULL OR attending IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') GROUP BY attending
