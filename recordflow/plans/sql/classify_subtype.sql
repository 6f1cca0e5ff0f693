WITH {classified_awards}
SELECT scholarship_name, search_text, sub_type FROM attrs
