-- needs: silver_customers
-- Customers whose location starts with a state code or whose e-mail is malformed.
SELECT code, 'location_starts_with_state' AS rule, location AS value FROM silver_customers
WHERE length(split_part(location, ',', 1)) = 2
UNION ALL SELECT code, 'email_hash', email FROM silver_customers WHERE contains(email, '#')
UNION ALL SELECT code, 'email_no_at', email FROM silver_customers WHERE email IS NOT NULL AND NOT contains(email, '@')
