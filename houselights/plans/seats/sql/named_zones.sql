-- The zone listings with their general names and ranks.
SELECT performance_id, polled_at, zone_id, zone_info.zone_group.id AS zone_group_id,
    zone_info.zone_group.alias_description AS zone_name,
    CASE zone_name WHEN 'Slips' THEN 'Amphitheatre' WHEN 'Grand Tier Boxes' THEN 'Grand Tier'
        WHEN 'Balcony Boxes' THEN 'Balcony' ELSE zone_name END AS zone_general,
    CASE zone_general WHEN 'Orchestra Stalls' THEN 0 WHEN 'Stalls Circle' THEN 1
        WHEN 'Grand Tier' THEN 2 WHEN 'Balcony' THEN 3 WHEN 'Amphitheatre' THEN 4
        WHEN 'WC Spaces' THEN 6 WHEN 'Companion Seat' THEN 6 END AS zone_rank
FROM zone_listings WHERE zone_id IS NOT NULL
