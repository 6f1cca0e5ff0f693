WITH {staged_applications}, {latest_applications}, decided AS (
  SELECT college_id, upper(trim(application_type)) AS application_type,
    lower(trim(application_results_status)) AS result
  FROM latest_state
  WHERE active_flag = 1 AND lower(trim(application_results_status)) IN ('accepted', 'denied', 'waitlisted', 'deferred')
)
SELECT college_id, application_type, count(*) AS n_decided,
  count(*) FILTER (WHERE result = 'accepted') AS n_accepted,
  (count(*) FILTER (WHERE result = 'accepted')) / count(*) AS acceptance_rate
FROM decided GROUP BY college_id, application_type
