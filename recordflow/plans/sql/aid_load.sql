WITH {classified_awards}, {staged_awards}, {loaded_awards}
SELECT * FROM loaded
