SELECT account_id, row_number() OVER in_turn AS step, entity, archived, start, page_id, outcome
FROM chain_walks
WINDOW in_turn AS (PARTITION BY account_id ORDER BY entity, archived, start)
QUALIFY sum((outcome = 'failed')::INT) OVER in_turn = (outcome = 'failed')::INT
