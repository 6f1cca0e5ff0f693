WITH {catalog_records}
SELECT scholarship_name, count(*) AS n_records,
  count(DISTINCT coalesce(categories, chr(0) || 'null')) AS n_distinct_records,
  list_sort(coalesce(list(DISTINCT categories) FILTER (WHERE categories IS NOT NULL), [])) AS categories
FROM records GROUP BY scholarship_name HAVING count(*) >= 2
