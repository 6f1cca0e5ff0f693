WITH {classified_awards}, {staged_awards}, {loaded_awards}
SELECT local_student_id, scholarship_name, count(*) AS n_rows FROM loaded
GROUP BY local_student_id, scholarship_name HAVING count(*) >= 2
