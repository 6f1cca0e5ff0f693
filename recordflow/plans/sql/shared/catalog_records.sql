header AS (
  SELECT export_file, trim(col1) AS h1, trim(col2) AS h2, trim(col3) AS h3
  FROM award_catalog WHERE line_no = 3
), bound AS (
  SELECT c.export_file, c.line_no,
    CASE WHEN h.h1 = 'Name' THEN c.col1 WHEN h.h2 = 'Name' THEN c.col2 WHEN h.h3 = 'Name' THEN c.col3 END AS raw_name,
    CASE WHEN h.h1 = 'Categories' THEN c.col1 WHEN h.h2 = 'Categories' THEN c.col2
         WHEN h.h3 = 'Categories' THEN c.col3 END AS raw_categories
  FROM award_catalog c JOIN header h USING (export_file)
  WHERE c.line_no > 3
), records AS (
  SELECT export_file, line_no,
    CASE WHEN raw_name IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE raw_name END AS scholarship_name,
    CASE WHEN raw_categories IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE raw_categories END AS categories
  FROM bound
)
