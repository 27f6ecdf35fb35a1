"""Readers for landed data and storage for the tables that jobs write."""
