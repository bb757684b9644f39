SELECT * EXCLUDE (is_next) FROM known_accounts WHERE NOT is_next
