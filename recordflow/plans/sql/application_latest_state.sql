WITH {staged_applications}, {latest_applications}
SELECT * FROM latest_state
