WITH {staged_applications}, pairs AS (
  SELECT *, nullif(regexp_extract(export_file, 'appdata_([^_/]*)_', 1), '') AS district
  FROM staged WHERE local_student_id IS NOT NULL AND college_id IS NOT NULL
), files AS (
  SELECT DISTINCT district, export_file, stamp FROM pairs
), chain AS (
  SELECT export_file, lag(export_file) OVER (PARTITION BY district ORDER BY stamp, export_file) AS prev_file FROM files
)
SELECT c.export_file, c.prev_file,
  (SELECT count(*) FROM pairs a WHERE a.export_file = c.export_file AND NOT EXISTS (
     SELECT 1 FROM pairs b WHERE b.export_file = c.prev_file
       AND b.local_student_id = a.local_student_id AND b.college_id = a.college_id)) AS n_added,
  (SELECT count(*) FROM pairs b WHERE b.export_file = c.prev_file AND NOT EXISTS (
     SELECT 1 FROM pairs a WHERE a.export_file = c.export_file
       AND b.local_student_id = a.local_student_id AND b.college_id = a.college_id)) AS n_dropped,
  (SELECT count(*) FROM pairs a JOIN pairs b
     ON b.export_file = c.prev_file AND a.export_file = c.export_file
    AND b.local_student_id = a.local_student_id AND b.college_id = a.college_id
   WHERE a.application_status IS DISTINCT FROM b.application_status
      OR a.application_type IS DISTINCT FROM b.application_type
      OR a.application_results_status IS DISTINCT FROM b.application_results_status) AS n_changed
FROM chain c WHERE c.prev_file IS NOT NULL
