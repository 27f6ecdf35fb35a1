-- The fresh events whose date the productions table lacks.
-- uses: events_normalise, production_partition_keys
SELECT * FROM events_normalise
ANTI JOIN production_partition_keys USING (venue_id, production_id, local_date, local_time)
