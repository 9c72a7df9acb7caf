-- The current state of every started item.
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
    item_id, title, dollars_at_stake, owner_team,
    last(e.status ORDER BY e.event_ts, e.event_id) AS status,
    s.event_ts AS created_at,
    max(e.event_ts) AS updated_at,
    count(*) - 1 AS changes
FROM starts s JOIN entries e USING (item_id)
GROUP BY ALL
