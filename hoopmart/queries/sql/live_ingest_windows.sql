-- uses: event_objects
SELECT timezone('UTC', date_trunc('hour', sent_at)) AS window_start,
    coalesce(event ->> '$.trace.producer_name', '') AS producer_name, count(*) AS messages,
    count(DISTINCT event_id) AS distinct_events, count(*) - count(DISTINCT event_id) AS retries,
    floor(max(epoch_us(msg_time) - epoch_us(sent_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM (
    SELECT *, event ->> 'event_id' AS event_id, event ->> 'ingested_at_utc' AS written,
        try_strptime(written, '%Y-%m-%dT%H:%M:%SZ') AS sent_at
    FROM event_objects
)
WHERE event_id IS NOT NULL AND strftime(sent_at, '%Y-%m-%dT%H:%M:%SZ') = written
GROUP BY ALL
