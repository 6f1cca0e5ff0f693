WITH {classified_awards}, {staged_awards}
SELECT local_student_id, scholarship_name, scholarship_amount, college_id, categories, award_name, primary_aid_type, sub_type, source FROM staging
