-- uses: judged_customers
SELECT * EXCLUDE (outcome) FROM judged_customers WHERE outcome = 'valid'
