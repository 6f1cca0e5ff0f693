WITH files AS (
  SELECT 'application_exports' AS "table", export_file, min(landed_at) AS landed_at
  FROM application_exports WHERE starts_with(export_file, 'landing/') GROUP BY export_file
  UNION ALL
  SELECT 'award_exports' AS "table", export_file, min(landed_at) AS landed_at
  FROM award_exports WHERE starts_with(export_file, 'landing/') GROUP BY export_file
), stamped AS (
  SELECT *, strptime(replace(substr(export_file, length(export_file) - 18, 15), ' ', '0'), '%Y%d%m_%H%M%S') AS stamp FROM files
)
SELECT s."table", s.export_file, s.stamp, s.landed_at,
  row_number() OVER (PARTITION BY s."table" ORDER BY s.stamp, s.export_file) AS batch_no,
  EXISTS (SELECT 1 FROM stamped o WHERE o."table" = s."table" AND o.stamp > s.stamp AND o.landed_at < s.landed_at) AS late
FROM stamped s
