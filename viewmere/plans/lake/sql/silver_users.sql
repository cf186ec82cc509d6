-- uses: clean_users
SELECT user_id, line_no, email, subscription_type, join_date, country, age, gender FROM clean_users
