WITH {staged_applications}, arrivals AS (
  SELECT export_file, min(landed_at) AS arrived FROM application_exports GROUP BY export_file
), decisions AS (
  SELECT s.local_student_id, s.college_id, lower(trim(s.application_results_status)) AS decision, s.export_file, a.arrived, s.stamp,
    row_number() OVER (PARTITION BY s.local_student_id, s.college_id, lower(trim(s.application_results_status))
      ORDER BY a.arrived, s.stamp, s.export_file) AS nth
  FROM staged s JOIN arrivals a USING (export_file)
  WHERE s.active_flag = 1 AND s.local_student_id IS NOT NULL AND s.college_id IS NOT NULL
    AND lower(trim(s.application_results_status)) IN ('accepted', 'denied', 'waitlisted', 'deferred')
)
SELECT local_student_id, college_id, decision, export_file, arrived AS landed_at,
  lag(decision) OVER (PARTITION BY local_student_id, college_id ORDER BY arrived, stamp, export_file) AS previous_decision
FROM decisions WHERE nth = 1
