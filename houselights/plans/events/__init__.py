"""Calendars, productions, the events table and their dashboard views."""
