"""Hall maps, prices and seat availability."""
