-- The catalog's rows and its edits, each with parsed dates and the reason that makes it unusable.
-- uses: valid_dates
WITH raw AS (
    SELECT NULL::BIGINT AS update_id, NULL::TIMESTAMPTZ AS ts, 'upsert' AS op, * FROM wells
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) FROM well_updates
)
SELECT update_id, ts, op, id_well, name, opens.day AS active_from, closes.day AS active_to,
       base_prod, daily_decline,
       CASE WHEN opens.day IS NULL THEN 'active_from'
            WHEN raw.active_to <> '' AND closes.day IS NULL THEN 'active_to'
            WHEN isfinite(base_prod) IS NOT TRUE THEN 'base_prod'
            WHEN isfinite(daily_decline) IS NOT TRUE THEN 'daily_decline' END AS reject_reason
FROM raw
LEFT JOIN valid_dates opens ON opens.text = raw.active_from
LEFT JOIN valid_dates closes ON closes.text = raw.active_to
