SELECT * EXCLUDE (response_id, finished_at) FROM parsed_profiles WHERE response_id IS NULL
