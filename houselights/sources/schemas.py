"""Declared schemas of the landing tables. Timestamps are timezone-naive and in UTC."""

# An event's relationships to tags, seasons and other resources.
LINKS_SCHEMA = "struct<data array<struct<id string, type string>>>"

LANDING_SCHEMAS = {
    "seat_polls": """
        performance_id bigint, polled_at timestamp_ntz, venue_id bigint, seat_id bigint,
        section_id bigint, seat_row string, seat_number string, screen_id bigint, zone_id bigint,
        seat_status_id bigint""",
    "zone_prices": """
        performance_id bigint, polled_at timestamp_ntz, zone_id bigint, price_type_id bigint,
        price double, is_enabled boolean""",
    "zone_listings": """
        performance_id bigint, polled_at timestamp_ntz, zone_id bigint,
        zone_info struct<
            description string,
            zone_group struct<id bigint, description string, alias_description string>>""",
    "seat_map_marks": "venue_id bigint, mark_id string, zone_name string, cx string, cy string",
    "api_payloads": """
        payload_id bigint, venue_id bigint, payload_type string, performance_id bigint,
        fetched_at timestamp_ntz, body string""",
    "site_pages": """
        page_id bigint, venue_id bigint, page_kind string, page_url string,
        fetched_at timestamp_ntz, html string""",
    "stored_events": f"""
        venue_id bigint, production_id bigint, performance_id string, event_type string,
        title string, location_name string, date_text string, time_text string,
        timestamp_ns bigint, day_name string, location_id string, performance_type string,
        slug string, event_url string, source_type string, carousel_description string,
        run_start string, run_end string, is_hidden boolean, tag_links {LINKS_SCHEMA},
        booking_seasons {LINKS_SCHEMA}, performance_times {LINKS_SCHEMA}, on_sale_dates {LINKS_SCHEMA},
        run_links {LINKS_SCHEMA}""",
    "stored_productions": """
        venue_id bigint, file_path string, timestamp_ns bigint, location_name string,
        slug string""",
    "stored_casts": """
        performance_id string, venue_id bigint, role_name string, artist_name string,
        is_replacing boolean, replaced_name string, source_url string, slug string,
        season_id string""",
    "store_documents": """
        doc_id bigint, venue_id bigint, doc_name string, written_at timestamp_ntz, body string""",
    "seen_times": "viewer_id bigint, venue_id bigint, seen_minute string",
    "task_requests": """
        request_id bigint, venue_id bigint, viewer_id bigint, requested_at timestamp_ntz,
        task_name string, performance_ref string, status_filter string""",
}

# State from previous runs and viewer activity. These tables don't exist in a new installation.
OPTIONAL_INPUTS = frozenset(
    {
        "stored_events",
        "stored_productions",
        "stored_casts",
        "store_documents",
        "seen_times",
    }
)
