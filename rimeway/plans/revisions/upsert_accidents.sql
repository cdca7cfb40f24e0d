WITH winners AS (
    SELECT * FROM accident_updates WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no DESC, update_id DESC) = 1
)
SELECT * FROM accidents ANTI JOIN winners USING (event_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, withdrawn) FROM winners WHERE NOT withdrawn
