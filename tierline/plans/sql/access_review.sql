-- uses: reviewed_accesses
SELECT access_id, username, layer, allowed FROM reviewed_accesses
