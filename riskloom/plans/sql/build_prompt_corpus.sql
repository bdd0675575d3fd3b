SELECT source, prompt_id, split, label, outcome FROM audited_prompts
