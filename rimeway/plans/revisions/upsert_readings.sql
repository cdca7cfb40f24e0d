WITH winners AS (
    SELECT * FROM condition_updates WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_no DESC, update_id DESC) = 1
)
SELECT * FROM conditions ANTI JOIN winners USING (record_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id) FROM winners
