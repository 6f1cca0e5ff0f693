WITH {classified_awards}
SELECT scholarship_name, search_text, primary_aid_type FROM attrs
