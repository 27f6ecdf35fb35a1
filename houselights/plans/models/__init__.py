"""Models for seat sales, zone prices and viewer recommendations."""
