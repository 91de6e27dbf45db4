-- uses: last_changes
SELECT dispatch_id, * EXCLUDE (dispatch_id, received_at) FROM last_changes
