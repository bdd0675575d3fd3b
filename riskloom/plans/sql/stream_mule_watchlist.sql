SELECT * FROM mule_accounts
