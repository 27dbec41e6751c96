SELECT * EXCLUDE (record_id) FROM usage_facts WHERE record_id IS NULL
