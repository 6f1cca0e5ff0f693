WITH header AS (
  SELECT export_file, trim(col1) AS h1, trim(col2) AS h2, trim(col3) AS h3, trim(col4) AS h4
  FROM college_exports WHERE line_no = 2
), bound AS (
  SELECT c.export_file, c.line_no,
    CASE WHEN h.h1 = 'College ID' THEN c.col1 WHEN h.h2 = 'College ID' THEN c.col2
         WHEN h.h3 = 'College ID' THEN c.col3 WHEN h.h4 = 'College ID' THEN c.col4 END AS v_id,
    CASE WHEN h.h1 = 'College Name' THEN c.col1 WHEN h.h2 = 'College Name' THEN c.col2
         WHEN h.h3 = 'College Name' THEN c.col3 WHEN h.h4 = 'College Name' THEN c.col4 END AS v_name,
    CASE WHEN h.h1 = 'CEEB' THEN c.col1 WHEN h.h2 = 'CEEB' THEN c.col2
         WHEN h.h3 = 'CEEB' THEN c.col3 WHEN h.h4 = 'CEEB' THEN c.col4 END AS v_ceeb,
    CASE WHEN h.h1 = 'State' THEN c.col1 WHEN h.h2 = 'State' THEN c.col2
         WHEN h.h3 = 'State' THEN c.col3 WHEN h.h4 = 'State' THEN c.col4 END AS v_state
  FROM college_exports c JOIN header h USING (export_file)
  WHERE c.line_no > 2
), records AS (
  SELECT export_file, line_no,
    CASE WHEN v_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE v_id END AS college_id,
    CASE WHEN v_name IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE v_name END AS college_name,
    CASE WHEN v_ceeb IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE v_ceeb END AS ceeb_code,
    CASE WHEN v_state IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE v_state END AS state
  FROM bound
), apps AS (
  SELECT * FROM (
    SELECT CASE WHEN college_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE college_id END AS college_id,
      CASE WHEN ceeb_code IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE ceeb_code END AS ceeb_code
    FROM application_exports WHERE starts_with(export_file, 'landing/')
  ) WHERE college_id IS NOT NULL AND ceeb_code IS NOT NULL
), dir AS (
  SELECT college_id, CASE WHEN trim(ceeb_code) IN ('', 'N/A') THEN NULL ELSE trim(ceeb_code) END AS directory_ceeb
  FROM (
    SELECT *, row_number() OVER (PARTITION BY college_id ORDER BY line_no) AS pos
    FROM records WHERE export_file = (SELECT max(export_file) FROM records)
  ) WHERE pos = 1
), joined AS (
  SELECT a.college_id, d.directory_ceeb, a.ceeb_code FROM apps a LEFT JOIN dir d USING (college_id)
)
SELECT college_id, any_value(directory_ceeb) AS directory_ceeb, count(*) AS n_rows,
  count(*) FILTER (WHERE directory_ceeb IS NULL OR ceeb_code <> directory_ceeb) AS n_mismatch,
  list_sort(list(DISTINCT ceeb_code)) AS app_codes
FROM joined GROUP BY college_id
HAVING count(*) FILTER (WHERE directory_ceeb IS NULL OR ceeb_code <> directory_ceeb) > 0
