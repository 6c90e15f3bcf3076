-- uses: judged_orders
SELECT * EXCLUDE (outcome), outcome AS _quarantine_reason
FROM judged_orders
WHERE outcome != 'valid'
