-- uses: last_changes
WITH outcomes AS (
    SELECT dispatch_id,
        CASE WHEN changed.dispatch_id IS NULL THEN 'untouched'
             WHEN legs.dispatch_id IS NULL THEN 'inserted'
             WHEN changed.actual_arrival_at IS NULL AND legs.actual_arrival_at IS NOT NULL THEN 'stale'
             ELSE 'updated' END AS outcome
    FROM legs FULL JOIN last_changes AS changed USING (dispatch_id)
)
SELECT legs.*, NULL::BIGINT AS change_seq, outcome
FROM legs JOIN outcomes USING (dispatch_id)
WHERE outcome IN ('untouched', 'stale')
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, changed_at, received_at)
FROM last_changes JOIN outcomes USING (dispatch_id)
WHERE outcome IN ('inserted', 'updated')
