WITH profiled AS (
  SELECT export_file, line_no,
    CASE WHEN local_student_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE local_student_id END AS sid,
    CASE WHEN college_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE college_id END AS cid,
    CAST(platform_student_id IS NULL OR platform_student_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') AS INTEGER) + CAST(local_student_id IS NULL OR local_student_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') AS INTEGER) + CAST(platform_school_id IS NULL OR platform_school_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') AS INTEGER) + CAST(local_school_id IS NULL OR local_school_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') AS INTEGER) + CAST(college_id IS NULL OR college_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') AS INTEGER) + CAST(ceeb_code IS NULL OR ceeb_code IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') AS INTEGER) + CAST(application_status IS NULL OR application_status IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') AS INTEGER) + CAST(application_type IS NULL OR application_type IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') AS INTEGER) + CAST(application_results_status IS NULL OR application_results_status IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') AS INTEGER) + CAST(attending IS NULL OR attending IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') AS INTEGER) AS null_cells
  FROM application_exports
), distinct_rows AS (
  SELECT export_file, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM application_exports) GROUP BY export_file
), pairs AS (
  SELECT export_file, count(*) AS n_pairs FROM (SELECT DISTINCT export_file, sid, cid FROM profiled) GROUP BY export_file
)
SELECT p.export_file, count(*) AS n_rows, any_value(d.n_distinct_rows) AS n_distinct_rows,
  any_value(q.n_pairs) AS n_pairs, CAST(sum(null_cells) AS BIGINT) AS n_null_cells,
  min(line_no) AS min_line_no, max(line_no) AS max_line_no
FROM profiled p JOIN distinct_rows d USING (export_file) JOIN pairs q USING (export_file)
GROUP BY p.export_file
