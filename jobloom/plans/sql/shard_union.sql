SELECT * EXCLUDE (damaged) FROM ($all_records) WHERE NOT damaged
