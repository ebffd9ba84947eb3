SELECT id, registered_date, registered_at FROM users
