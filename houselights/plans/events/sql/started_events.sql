-- The stored events with their start, in UTC and on the local clock.
SELECT *, @local(starts_utc) AS starts_local
FROM (SELECT *, make_timestamp(@rounded(timestamp_ns, 1000)) AS starts_utc FROM stored_events)
