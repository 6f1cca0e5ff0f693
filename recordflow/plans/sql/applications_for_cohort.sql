SELECT * FROM application_exports WHERE class_year BETWEEN 2021 AND 2021
