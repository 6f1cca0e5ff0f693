WITH {staged_applications}, {latest_applications}
SELECT college_id, count(*) AS n_applications, count(DISTINCT local_student_id) AS n_students,
  count(*) FILTER (WHERE application_status = 'submitted') AS n_submitted,
  count(*) FILTER (WHERE application_status = 'pending') AS n_pending,
  count(*) FILTER (WHERE active_flag = 0) AS n_cancelled,
  count(*) FILTER (WHERE lower(trim(application_results_status)) = 'accepted') AS n_accepted,
  count(*) FILTER (WHERE lower(trim(application_results_status)) = 'denied') AS n_denied,
  count(*) FILTER (WHERE lower(trim(application_results_status)) = 'waitlisted') AS n_waitlisted,
  count(*) FILTER (WHERE attending = 'yes') AS n_attending
FROM latest_state GROUP BY college_id
