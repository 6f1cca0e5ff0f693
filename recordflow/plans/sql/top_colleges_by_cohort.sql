WITH rows AS (
  SELECT class_year,
    CASE WHEN college_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE college_id END AS cid,
    CASE WHEN local_student_id IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'nan', '#N/A') THEN NULL ELSE local_student_id END AS sid
  FROM application_exports WHERE starts_with(export_file, 'landing/')
), scored AS (
  SELECT class_year, cid AS college_id, count(DISTINCT sid) AS n_students FROM rows
  WHERE cid IS NOT NULL GROUP BY class_year, cid
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY class_year ORDER BY n_students DESC, college_id) AS rank FROM scored
)
SELECT class_year, CAST(rank AS INTEGER) AS rank, college_id, n_students FROM ranked WHERE rank <= 10
