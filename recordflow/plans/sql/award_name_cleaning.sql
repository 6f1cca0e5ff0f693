WITH {classified_awards}
SELECT scholarship_name, categories, college_id, award_name, search_text FROM attrs
