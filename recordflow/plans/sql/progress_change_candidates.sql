WITH {staged_applications}, pairs AS (
  SELECT s.export_file, s.line_no, s.local_student_id, s.college_id,
    list_sort(list_filter([
    CASE WHEN s.platform_student_id IS NOT NULL AND p.platform_student_id IS NOT NULL AND s.platform_student_id <> p.platform_student_id THEN 'platform_student_id' END,
    CASE WHEN s.platform_school_id IS NOT NULL AND p.platform_school_id IS NOT NULL AND s.platform_school_id <> p.platform_school_id THEN 'platform_school_id' END,
    CASE WHEN s.local_school_id IS NOT NULL AND p.local_school_id IS NOT NULL AND s.local_school_id <> p.local_school_id THEN 'local_school_id' END,
    CASE WHEN s.ceeb_code IS NOT NULL AND p.ceeb_code IS NOT NULL AND s.ceeb_code <> p.ceeb_code THEN 'ceeb_code' END,
    CASE WHEN s.application_type IS NOT NULL AND p.application_type IS NOT NULL AND s.application_type <> p.application_type THEN 'application_type' END,
    CASE WHEN s.application_status IS NOT NULL AND p.application_status IS NOT NULL AND s.application_status <> p.application_status THEN 'application_status' END,
    CASE WHEN s.active_flag IS NOT NULL AND p.active_flag IS NOT NULL AND s.active_flag <> p.active_flag THEN 'active_flag' END,
    CASE WHEN s.attending IS NOT NULL AND p.attending IS NOT NULL AND s.attending <> p.attending THEN 'attending' END
    ], lambda x: x IS NOT NULL)) AS changed_columns
  FROM staged s JOIN progress_current p
    ON s.local_student_id = p.local_student_id AND s.college_id = p.college_id
  WHERE NOT s.rejected
)
SELECT * FROM pairs WHERE len(changed_columns) > 0
