WITH {classified_awards}, counted AS (
  SELECT a.scholarship_name, lower(a.award_name) AS norm_label, count(*) AS n
  FROM award_exports e JOIN attrs a ON e.scholarship_name = a.scholarship_name
  GROUP BY a.scholarship_name, lower(a.award_name)
)
SELECT norm_label, count(*) AS n_names, list_sort(list(scholarship_name)) AS names, sum(n) AS n_rows
FROM counted GROUP BY norm_label HAVING count(*) >= 2
