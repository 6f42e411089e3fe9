SELECT passenger_id, email FROM passenger WHERE NOT regexp_full_match(email, '(?s).+@.+\..+')
