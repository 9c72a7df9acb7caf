-- Every item's statuses in time order.
WITH starts AS (
    SELECT *
    FROM ledger_events
    WHERE event_kind = 'add'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY event_ts, event_id) = 1
), entries AS (
    SELECT item_id, event_id, event_ts, 'proposed' AS status, NULL AS note FROM starts
    UNION
    SELECT item_id, e.event_id, e.event_ts, e.status, e.note
    FROM ledger_events e JOIN starts s USING (item_id)
    WHERE e.event_kind = 'set_status'
        AND e.status IN ('proposed', 'accepted', 'rejected', 'done')
        AND (e.event_ts, e.event_id) > (s.event_ts, s.event_id)
)
SELECT
    item_id,
    row_number() OVER history::INT AS step,
    status,
    event_ts AS changed_at,
    note,
    lead(event_ts) OVER history AS valid_until
FROM entries
WINDOW history AS (PARTITION BY item_id ORDER BY event_ts, event_id)
