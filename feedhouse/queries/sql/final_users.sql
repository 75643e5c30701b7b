SELECT * FROM build_users WHERE user_name IS NOT NULL
