"""Maintenance jobs for landing zone data."""
