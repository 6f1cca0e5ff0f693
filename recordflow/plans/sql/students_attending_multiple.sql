WITH {staged_applications}, {latest_applications}
SELECT local_student_id, count(*) AS n_colleges, list_sort(list(college_id)) AS colleges
FROM latest_state WHERE lower(trim(attending)) = 'yes'
GROUP BY local_student_id HAVING count(*) >= 2
