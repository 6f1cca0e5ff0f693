WITH {staged_applications}, {latest_applications}, applied AS (
  SELECT l.*, regexp_extract(l.last_file, 'appdata_([^_/]*)_', 1) AS district, s.local_school_id
  FROM latest_state l JOIN latest s USING (local_student_id, college_id)
  WHERE s.pos = 1 AND l.active_flag = 1
), student_aid AS (
  SELECT local_student_id, sum(scholarship_amount) AS aid FROM (
    SELECT DISTINCT local_student_id, scholarship_name, scholarship_amount FROM award_exports
  ) GROUP BY local_student_id
), grouped AS (
  SELECT 3 AS level, district, local_school_id, class_year, * EXCLUDE (district, local_school_id, class_year) FROM applied
  UNION ALL SELECT 2, district, local_school_id, NULL, * EXCLUDE (district, local_school_id, class_year) FROM applied
  UNION ALL SELECT 1, district, NULL, NULL, * EXCLUDE (district, local_school_id, class_year) FROM applied
  UNION ALL SELECT 0, NULL, NULL, NULL, * EXCLUDE (district, local_school_id, class_year) FROM applied
), counted AS (
  SELECT level, district, local_school_id, class_year, count(*) AS n_applications, count(DISTINCT local_student_id) AS n_students,
    count(DISTINCT local_student_id) FILTER (WHERE lower(trim(application_results_status)) = 'accepted') AS n_accepted,
    count(DISTINCT local_student_id) FILTER (WHERE lower(trim(attending)) = 'yes') AS n_attending
  FROM grouped GROUP BY level, district, local_school_id, class_year
), awarded AS (
  SELECT level, district, local_school_id, class_year, CAST(sum(aid) AS DECIMAL(22, 2)) AS total_aid
  FROM (SELECT DISTINCT level, district, local_school_id, class_year, local_student_id FROM grouped) LEFT JOIN student_aid USING (local_student_id)
  GROUP BY level, district, local_school_id, class_year
)
SELECT c.*, a.total_aid FROM counted c JOIN awarded a
  ON a.level = c.level AND a.district IS NOT DISTINCT FROM c.district
 AND a.local_school_id IS NOT DISTINCT FROM c.local_school_id AND a.class_year IS NOT DISTINCT FROM c.class_year
