WITH {staged_applications}, {latest_applications}, counted AS (
  SELECT class_year, college_id,
    count(*) FILTER (WHERE lower(trim(application_results_status)) = 'accepted') AS n_accepted,
    count(*) FILTER (WHERE lower(trim(attending)) = 'yes') AS n_attending,
    count(*) FILTER (WHERE lower(trim(application_results_status)) = 'accepted'
                       AND lower(trim(attending)) = 'yes') AS n_accepted_attending
  FROM latest_state GROUP BY class_year, college_id
)
SELECT *, CASE WHEN n_accepted > 0 THEN n_accepted_attending / n_accepted END AS yield_rate
FROM counted WHERE n_accepted > 0 OR n_attending > 0
