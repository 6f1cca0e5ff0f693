WITH {staged_applications}, {latest_applications}, applications AS (
  SELECT p.local_student_id, p.college_id,
    min(file_date) FILTER (WHERE p.application_status = 'submitted') AS submitted,
    min(file_date) FILTER (WHERE p.active_flag = 1
      AND lower(trim(p.application_results_status)) IN ('accepted', 'denied', 'waitlisted', 'deferred')) AS decided,
    any_value(l.active_flag) AS active_flag
  FROM pairs p JOIN latest_state l USING (local_student_id, college_id) GROUP BY p.local_student_id, p.college_id
), counted AS (
  SELECT *, decided - submitted AS days FROM applications WHERE submitted IS NOT NULL AND (decided IS NULL OR decided >= submitted)
), ranked AS (
  SELECT *, count(days) OVER (PARTITION BY college_id ORDER BY days NULLS LAST) AS within, count(days) OVER (PARTITION BY college_id) AS n FROM counted
)
SELECT college_id, count(days) AS n_decided, count(*) FILTER (WHERE days IS NULL AND active_flag = 1) AS n_waiting,
  CAST(min(days) FILTER (WHERE 10 * within >= 5 * n) AS INT) AS median_days, CAST(min(days) FILTER (WHERE 10 * within >= 9 * n) AS INT) AS p90_days
FROM ranked GROUP BY college_id
