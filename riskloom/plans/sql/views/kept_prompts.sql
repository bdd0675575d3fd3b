SELECT * FROM audited_prompts WHERE outcome = 'kept'
