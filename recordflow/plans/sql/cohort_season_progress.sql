WITH {staged_applications}, listed AS (
  SELECT * FROM kept WHERE local_student_id IS NOT NULL AND college_id IS NOT NULL
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(stamp)), max(stamp), INTERVAL 1 MONTH)) AS DATE) AS month FROM listed
), standing AS (
  SELECT * FROM (
    SELECT m.month, l.*, row_number() OVER (
      PARTITION BY m.month, l.local_student_id, l.college_id ORDER BY l.stamp DESC, l.export_file DESC) AS place
    FROM months m JOIN listed l ON l.stamp < m.month + INTERVAL 1 MONTH
  ) WHERE place = 1
)
SELECT class_year, month,
  count(*) FILTER (WHERE active_flag = 1) AS n_applications,
  count(DISTINCT local_student_id) FILTER (WHERE active_flag = 1) AS n_students,
  count(*) FILTER (WHERE active_flag = 1 AND application_status = 'submitted') AS n_submitted,
  count(*) FILTER (WHERE active_flag = 1 AND lower(trim(application_results_status)) = 'accepted') AS n_accepted,
  count(*) FILTER (WHERE active_flag = 1 AND lower(trim(attending)) = 'yes') AS n_attending
FROM standing GROUP BY class_year, month
