SELECT * EXCLUDE (received_at) FROM screened_prompts
