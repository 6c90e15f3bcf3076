-- uses: judged_orders
SELECT * EXCLUDE (outcome) FROM judged_orders WHERE outcome = 'valid'
