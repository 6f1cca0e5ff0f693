latest_files AS (
  SELECT class_year, arg_max(export_file, (strptime(replace(substr(export_file, length(export_file) - 18, 15), ' ', '0'), '%Y%d%m_%H%M%S'), export_file)) AS export_file
  FROM (SELECT DISTINCT class_year, export_file FROM award_exports) GROUP BY class_year
), chosen AS (
  SELECT * FROM award_exports WHERE export_file IN (SELECT export_file FROM latest_files)
), triples AS (
  SELECT local_student_id, scholarship_name, scholarship_amount, min(class_year) AS class_year
  FROM chosen GROUP BY local_student_id, scholarship_name, scholarship_amount
), staging AS (
  SELECT t.local_student_id, t.scholarship_name, t.scholarship_amount, a.college_id, a.categories, a.award_name,
    a.primary_aid_type, a.sub_type, a.source, t.class_year
  FROM triples t LEFT JOIN attrs a ON t.scholarship_name IS NOT DISTINCT FROM a.scholarship_name
)
