WITH {classified_awards}
SELECT scholarship_name, search_text, source FROM attrs
