WITH landing AS (
  SELECT DISTINCT * FROM application_exports WHERE starts_with(export_file, 'landing/')
), cleared AS (
  SELECT export_file, line_no, landed_at, class_year,
    CASE WHEN platform_student_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE platform_student_id END AS platform_student_id,
    CASE WHEN local_student_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE local_student_id END AS local_student_id,
    CASE WHEN platform_school_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE platform_school_id END AS platform_school_id,
    CASE WHEN local_school_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE local_school_id END AS local_school_id,
    CASE WHEN college_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE college_id END AS college_id,
    CASE WHEN ceeb_code IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE ceeb_code END AS ceeb_code,
    CASE WHEN application_status IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE application_status END AS application_status,
    CASE WHEN application_type IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE application_type END AS application_type,
    CASE WHEN application_results_status IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE application_results_status END AS application_results_status,
    CASE WHEN attending IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE attending END AS attending
  FROM landing
), marked AS (
  SELECT *, application_status IS NOT DISTINCT FROM 'cancelled' AS is_cancelled FROM cleared
)
SELECT export_file, line_no, platform_student_id, local_student_id, platform_school_id, local_school_id, college_id, ceeb_code, application_status, application_type, application_results_status, attending
FROM marked c
WHERE is_cancelled AND NOT EXISTS (
  SELECT 1 FROM marked a
  WHERE NOT a.is_cancelled AND a.export_file = c.export_file
    AND a.local_student_id IS NOT DISTINCT FROM c.local_student_id
    AND a.college_id IS NOT DISTINCT FROM c.college_id)
