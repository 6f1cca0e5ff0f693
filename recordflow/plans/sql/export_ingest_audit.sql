WITH {staged_applications}, arrived AS (
  SELECT export_file, min(landed_at) AS landed_at, count(*) AS n_all
  FROM application_exports WHERE starts_with(export_file, 'landing/') GROUP BY export_file
), distinct_rows AS (
  SELECT export_file, count(*) AS n_rows FROM landing GROUP BY export_file
), kept_counts AS (
  SELECT export_file, count(*) AS n_kept, count(*) FILTER (WHERE active_flag = 0) AS n_cancelled,
    bool_or(rejected) AS rejected
  FROM staged GROUP BY export_file
)
SELECT a.export_file, a.landed_at, d.n_rows, coalesce(k.n_kept, 0) AS n_kept,
  coalesce(k.n_cancelled, 0) AS n_cancelled, coalesce(k.rejected, false) AS rejected,
  a.n_all > d.n_rows AS delivered_twice
FROM arrived a JOIN distinct_rows d USING (export_file) LEFT JOIN kept_counts k USING (export_file)
