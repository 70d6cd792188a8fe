WITH linked AS (
    SELECT *, lag(is_full) OVER chain AS follows_full, lead(start) OVER chain AS later
    FROM sound_pages WINDOW chain AS (PARTITION BY account_id, entity, archived ORDER BY start)
),
expected AS (
    SELECT *, 1::BIGINT AS start, 'missing_head' AS problem FROM all_chains
    UNION ALL
    SELECT account_id, entity, archived, start + 200, if(later IS NULL, 'missing_tail', 'gap')
    FROM linked WHERE is_full
)
SELECT * FROM expected ANTI JOIN linked USING (account_id, entity, archived, start)
UNION ALL
SELECT account_id, entity, archived, start, 'overrun' FROM linked WHERE NOT follows_full
