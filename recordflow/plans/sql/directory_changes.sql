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
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY export_file, college_id ORDER BY line_no) AS pos
    FROM records WHERE college_id IS NOT NULL
  ) WHERE pos = 1
), files AS (
  SELECT export_file, lead(export_file) OVER (ORDER BY export_file) AS next_file
  FROM (SELECT DISTINCT export_file FROM records)
)
SELECT a.college_id, a.export_file AS from_file, b.export_file AS to_file,
  a.college_name AS old_name, b.college_name AS new_name, a.ceeb_code AS old_ceeb, b.ceeb_code AS new_ceeb
FROM firsts a JOIN files f ON f.export_file = a.export_file
JOIN firsts b ON b.export_file = f.next_file AND b.college_id = a.college_id
WHERE a.college_name IS DISTINCT FROM b.college_name OR a.ceeb_code IS DISTINCT FROM b.ceeb_code
