-- uses: judged_customers
SELECT * EXCLUDE (outcome), outcome AS _quarantine_reason
FROM judged_customers
WHERE outcome != 'valid'
