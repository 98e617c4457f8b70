-- Reference result of nav_feed_stream_merge over the raw tables, for tests.
WITH feed_docs AS (
    SELECT amfi_code, fetched_at,
        CASE WHEN json_valid(payload) THEN from_json(payload, '{"data": [{"date": "VARCHAR", "nav": "VARCHAR"}]}') END AS j
    FROM nav_feed
), feed_entries AS (
    SELECT amfi_code, fetched_at, unnest(j.data) AS x FROM feed_docs WHERE j IS NOT NULL
), feed_rows AS (
    SELECT amfi_code,
        CASE WHEN regexp_full_match(trim(x.date, w.c), '\d{2}-\d{2}-\d{4}')
             THEN try_strptime(trim(x.date, w.c), '%d-%m-%Y')::DATE END AS nav_date,
        TRY_CAST(round(TRY_CAST(trim(x.nav, w.c) AS DECIMAL(38,10)), 4) AS DECIMAL(12,4)) AS nav, fetched_at
    FROM feed_entries, ws w
), batch AS (
    SELECT amfi_code, nav_date, nav FROM feed_rows WHERE nav_date IS NOT NULL AND nav > 0
    QUALIFY row_number() OVER (PARTITION BY amfi_code, nav_date ORDER BY fetched_at, nav) = 1
)
SELECT amfi_code, nav_date, nav FROM clean_nav_history
UNION ALL
SELECT b.amfi_code, b.nav_date, b.nav FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM clean_nav_history h WHERE h.amfi_code = b.amfi_code AND h.nav_date = b.nav_date)
