WITH {classified_awards}, {staged_awards}, positions AS (
  SELECT local_student_id, scholarship_name, scholarship_amount,
    max((strptime(replace(substr(export_file, length(export_file) - 18, 15), ' ', '0'), '%Y%d%m_%H%M%S'), line_no)) AS last_seen
  FROM chosen GROUP BY local_student_id, scholarship_name, scholarship_amount
), src AS (
  SELECT s.*, p.last_seen FROM staging s JOIN positions p
    ON s.local_student_id IS NOT DISTINCT FROM p.local_student_id
   AND s.scholarship_name IS NOT DISTINCT FROM p.scholarship_name
   AND s.scholarship_amount IS NOT DISTINCT FROM p.scholarship_amount
), candidates AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY local_student_id, scholarship_name ORDER BY last_seen DESC) AS pos FROM src
  ) WHERE pos = 1
), tgt AS (
  SELECT row_number() OVER () AS tid, * FROM aid_current
), updates AS (
  SELECT t.tid, count(*) AS n_updaters, arg_max(s, s.last_seen) AS s
  FROM tgt t JOIN candidates s
    ON t.local_student_id = s.local_student_id AND t.scholarship_name = s.scholarship_name
  WHERE (coalesce(t.scholarship_amount, 0) <> coalesce(s.scholarship_amount, 0)
    OR coalesce(t.college_id, '0') <> coalesce(s.college_id, '0')
    OR coalesce(t.categories, '') <> coalesce(s.categories, '')
    OR coalesce(t.award_name, '') <> coalesce(s.award_name, '')
    OR coalesce(t.primary_aid_type, '') <> coalesce(s.primary_aid_type, '')
    OR coalesce(t.sub_type, '') <> coalesce(s.sub_type, '')
    OR coalesce(t.source, '') <> coalesce(s.source, ''))
  GROUP BY t.tid
), kept AS (
  SELECT t.local_student_id, t.scholarship_name,
    CASE WHEN u.n_updaters > 1 THEN error('two source rows would update one target row') END AS failed,
    CASE WHEN u.tid IS NULL THEN t.scholarship_amount ELSE u.s.scholarship_amount END AS scholarship_amount,
    CASE WHEN u.tid IS NULL THEN t.college_id ELSE u.s.college_id END AS college_id,
    CASE WHEN u.tid IS NULL THEN t.categories ELSE u.s.categories END AS categories,
    CASE WHEN u.tid IS NULL THEN t.award_name ELSE u.s.award_name END AS award_name,
    CASE WHEN u.tid IS NULL THEN t.primary_aid_type ELSE u.s.primary_aid_type END AS primary_aid_type,
    CASE WHEN u.tid IS NULL THEN t.sub_type ELSE u.s.sub_type END AS sub_type,
    CASE WHEN u.tid IS NULL THEN t.source ELSE u.s.source END AS source
  FROM tgt t LEFT JOIN updates u USING (tid)
), inserted AS (
  SELECT s.* FROM src s WHERE NOT EXISTS (
    SELECT 1 FROM aid_current t
    WHERE t.local_student_id = s.local_student_id AND t.scholarship_name = s.scholarship_name)
), loaded AS (
  SELECT local_student_id, scholarship_name, scholarship_amount, college_id, categories, award_name, primary_aid_type, sub_type, source FROM kept
  UNION ALL
  SELECT local_student_id, scholarship_name, scholarship_amount, college_id, categories, award_name, primary_aid_type, sub_type, source FROM inserted
)
SELECT * FROM loaded
