WITH names AS (
  SELECT DISTINCT scholarship_name, categories FROM aid_current
), step1 AS (
  SELECT *, regexp_replace(scholarship_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s1 FROM names
), cleaned AS (
  SELECT scholarship_name, categories,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(s1, '^\p{Nd}{3,4}', ''), '[-_]', ' ', 'g'), ' {2,}', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS award_name
  FROM step1
), named AS (
  SELECT *, lower(regexp_replace(award_name || ' ' || coalesce(categories, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS search_text FROM cleaned
), texts AS (
  SELECT DISTINCT search_text FROM named WHERE search_text IS NOT NULL
), primary_aid_type_rules(rule_no, token, kind, label) AS (
  VALUES
    (0, 'scholarship', 'anywhere', 'Scholarship'),
    (1, 'national merit', 'anywhere', 'Scholarship'),
    (2, 'schoalrship', 'anywhere', 'Scholarship'),
    (3, 'sholarship', 'anywhere', 'Scholarship'),
    (4, 'schloarship', 'anywhere', 'Scholarship'),
    (5, 'scholarsip', 'anywhere', 'Scholarship'),
    (6, 'scholarsshipi', 'anywhere', 'Scholarship'),
    (7, 'grant', 'anywhere', 'Grant'),
    (8, 'pell', 'anywhere', 'Grant'),
    (9, 'seog', 'word', 'Grant'),
    (10, 'teog', 'word', 'Grant'),
    (11, 'tpeg', 'word', 'Grant'),
    (12, 'teg', 'word', 'Grant'),
    (13, 'fseog', 'word', 'Grant'),
    (14, 'teach', 'word', 'Grant'),
    (15, 'loan', 'anywhere', 'Loan'),
    (16, 'sub', 'word', 'Loan'),
    (17, 'perkins', 'word', 'Loan'),
    (18, 'parent', 'word', 'Loan'),
    (19, 'subsid', 'prefix', 'Loan'),
    (20, 'unsubsid', 'prefix', 'Loan'),
    (21, 'workstudy', 'anywhere', 'Work Study'),
    (22, 'work study', 'anywhere', 'Work Study'),
    (23, 'work_study', 'anywhere', 'Work Study'),
    (24, 'efc', 'anywhere', 'EFC'),
    (25, 'work.study', 'pattern', NULL),
    (26, 'sar', 'word', NULL)
), primary_aid_type_hits AS (
  SELECT t.search_text, p.i, r.rule_no,
    CASE WHEN r.kind = 'pattern' THEN substr(t.search_text, p.i, 10) ELSE r.token END AS matched, r.label, r.kind
  FROM texts t
  CROSS JOIN LATERAL (SELECT unnest(range(1, length(t.search_text) + 1)) AS i) p
  JOIN primary_aid_type_rules r ON (
    CASE
      WHEN r.kind = 'pattern' THEN regexp_full_match(substr(t.search_text, p.i, 10), '(?s)work.study')
      ELSE substr(t.search_text, p.i, length(r.token)) = r.token
    END)
  WHERE (r.kind NOT IN ('word', 'prefix') OR p.i = 1
         OR NOT regexp_full_match(substr(t.search_text, p.i - 1, 1), '[\p{L}\p{N}_]'))
    AND (r.kind <> 'word' OR p.i + length(r.token) > length(t.search_text)
         OR NOT regexp_full_match(substr(t.search_text, p.i + length(r.token), 1), '[\p{L}\p{N}_]'))
), primary_aid_type_first AS (
  SELECT search_text, arg_min(coalesce(label, matched), (i, rule_no)) AS primary_aid_type
  FROM primary_aid_type_hits GROUP BY search_text
), sub_type_rules(rule_no, token, kind, label) AS (
  VALUES
    (0, 'sub', 'word', 'Subsidized'),
    (1, 'subsid', 'prefix', 'Subsidized'),
    (2, 'unsub', 'word', 'Unsubsidized'),
    (3, 'unsubsid', 'prefix', 'Unsubsidized'),
    (4, 'perkins', 'word', 'Perkins'),
    (5, 'parent', 'word', 'Parent Plus'),
    (6, 'hazlewood', 'word', 'Hazlewood Act'),
    (7, 'teg', 'word', 'TEG'),
    (8, 'tpeg', 'word', 'TPEG'),
    (9, 'seog', 'word', 'FSEOG'),
    (10, 'fseog', 'word', 'FSEOG'),
    (11, 'teog', 'word', 'TEOG'),
    (12, 'teach', 'word', 'TEACH'),
    (13, 'pell', 'word', 'Pell'),
    (14, 'national merit', 'anywhere', 'National Merit'),
    (15, 'sar', 'word', 'SAR')
), sub_type_hits AS (
  SELECT t.search_text, p.i, r.rule_no,
    CASE WHEN r.kind = 'pattern' THEN substr(t.search_text, p.i, 10) ELSE r.token END AS matched, r.label, r.kind
  FROM texts t
  CROSS JOIN LATERAL (SELECT unnest(range(1, length(t.search_text) + 1)) AS i) p
  JOIN sub_type_rules r ON (
    CASE
      WHEN r.kind = 'pattern' THEN regexp_full_match(substr(t.search_text, p.i, 10), '(?s)work.study')
      ELSE substr(t.search_text, p.i, length(r.token)) = r.token
    END)
  WHERE (r.kind NOT IN ('word', 'prefix') OR p.i = 1
         OR NOT regexp_full_match(substr(t.search_text, p.i - 1, 1), '[\p{L}\p{N}_]'))
    AND (r.kind <> 'word' OR p.i + length(r.token) > length(t.search_text)
         OR NOT regexp_full_match(substr(t.search_text, p.i + length(r.token), 1), '[\p{L}\p{N}_]'))
), sub_type_first AS (
  SELECT search_text, arg_min(coalesce(label, matched), (i, rule_no)) AS sub_type
  FROM sub_type_hits GROUP BY search_text
), source_rules(rule_no, token, kind, label) AS (
  VALUES
    (0, 'fed', 'anywhere', 'Federal'),
    (1, 'pell', 'anywhere', 'Federal'),
    (2, 'loanf', 'anywhere', 'Federal'),
    (3, 'grantf', 'anywhere', 'Federal'),
    (4, 'stategrant', 'anywhere', 'State'),
    (5, 'state grants', 'anywhere', 'State'),
    (6, 'teg', 'anywhere', 'State'),
    (7, 'tpeg', 'anywhere', 'State'),
    (8, 'private', 'anywhere', 'Private/Alternative'),
    (9, 'institutional', 'anywhere', 'Institutional'),
    (10, 'granti', 'anywhere', 'Institutional')
), source_hits AS (
  SELECT t.search_text, p.i, r.rule_no,
    CASE WHEN r.kind = 'pattern' THEN substr(t.search_text, p.i, 10) ELSE r.token END AS matched, r.label, r.kind
  FROM texts t
  CROSS JOIN LATERAL (SELECT unnest(range(1, length(t.search_text) + 1)) AS i) p
  JOIN source_rules r ON (
    CASE
      WHEN r.kind = 'pattern' THEN regexp_full_match(substr(t.search_text, p.i, 10), '(?s)work.study')
      ELSE substr(t.search_text, p.i, length(r.token)) = r.token
    END)
  WHERE (r.kind NOT IN ('word', 'prefix') OR p.i = 1
         OR NOT regexp_full_match(substr(t.search_text, p.i - 1, 1), '[\p{L}\p{N}_]'))
    AND (r.kind <> 'word' OR p.i + length(r.token) > length(t.search_text)
         OR NOT regexp_full_match(substr(t.search_text, p.i + length(r.token), 1), '[\p{L}\p{N}_]'))
), source_first AS (
  SELECT search_text, arg_min(coalesce(label, matched), (i, rule_no)) AS source
  FROM source_hits GROUP BY search_text
), fresh AS (
  SELECT n.scholarship_name, n.categories, n.award_name, p.primary_aid_type, s.sub_type, f.source
  FROM named n
  LEFT JOIN primary_aid_type_first p USING (search_text)
  LEFT JOIN sub_type_first s USING (search_text)
  LEFT JOIN source_first f USING (search_text)
)
SELECT a.local_student_id, a.scholarship_name,
  a.award_name AS old_award_name, f.award_name AS new_award_name,
  a.primary_aid_type AS old_primary, f.primary_aid_type AS new_primary,
  a.sub_type AS old_sub_type, f.sub_type AS new_sub_type,
  a.source AS old_source, f.source AS new_source
FROM aid_current a JOIN fresh f
  ON a.scholarship_name IS NOT DISTINCT FROM f.scholarship_name AND a.categories IS NOT DISTINCT FROM f.categories
WHERE a.award_name IS DISTINCT FROM f.award_name OR a.primary_aid_type IS DISTINCT FROM f.primary_aid_type
   OR a.sub_type IS DISTINCT FROM f.sub_type OR a.source IS DISTINCT FROM f.source
