"""Domain constants for the ticket site and its venues: names, URLs and time periods."""

from datetime import datetime, timedelta

LOCAL_ZONE = "Europe/London"

# Default as-of time, in UTC. Jobs never read the system clock, so reruns are deterministic.
DEFAULT_AS_OF = datetime(2024, 10, 24, 12)

# An event still counts as upcoming for an hour after it has started.
LATE_ARRIVAL_GRACE_PERIOD = timedelta(hours=1)

# An event stays on the timeline for two days. After that it is past, and its cast is final.
SETTLING_PERIOD = timedelta(days=2)

MAIN_STAGE = "Main Stage"
REHEARSAL_TITLE = "Friends Rehearsals"

# Cast members that are in nearly every performance, and so are not treated as artists.
ENSEMBLES = ("House Orchestra", "House Chorus")

# Seat statuses. The dashboard also shows seats in someone's basket as available.
FREE = 0
IN_BASKET = 4
DASHBOARD_STATUSES = (FREE, IN_BASKET)

# Ticket site paths and URLs.
EVENTS_PATH = "/tickets-and-events/"
CAST_LIST_PATH = "/cast-list/"
EVENT_URL = "https://tickets.example/tickets-and-events/"
CAST_API_URL = "https://tickets.example/api/account-activities?ids="
BOOKING_URL = "https://tickets.example/checkout/"
SEAT_MAP_URL = "https://tickets.example/seatmap?performanceId="
SEAT_VIEW_URL = "https://media.example/view-from-seat/seat-"
