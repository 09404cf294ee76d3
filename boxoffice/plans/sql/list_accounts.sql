-- Account directory without password hashes.
SELECT id_user, login_email, registration_date FROM user_account
