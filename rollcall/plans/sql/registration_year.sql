SELECT id, reg_year FROM users
