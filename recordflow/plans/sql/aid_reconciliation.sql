WITH {classified_awards}, {staged_awards}, {loaded_awards}, rows_of_both AS (
  SELECT local_student_id, scholarship_name, scholarship_amount, 1 AS p, 0 AS e FROM loaded
  UNION ALL
  SELECT local_student_id, scholarship_name, scholarship_amount, 0, 1 FROM staging
), awards AS (
  SELECT local_student_id, scholarship_name, CAST(sum(p) AS BIGINT) AS n_production, CAST(sum(e) AS BIGINT) AS n_exports,
    CAST(coalesce(sum(scholarship_amount) FILTER (WHERE p = 1), 0) AS DECIMAL(22, 2)) AS production_total,
    CAST(coalesce(sum(scholarship_amount) FILTER (WHERE e = 1), 0) AS DECIMAL(22, 2)) AS exports_total
  FROM rows_of_both WHERE local_student_id IS NOT NULL AND scholarship_name IS NOT NULL
  GROUP BY local_student_id, scholarship_name
)
SELECT *, production_total - exports_total AS overstated FROM awards
WHERE n_production = 0 OR n_exports = 0 OR production_total <> exports_total
