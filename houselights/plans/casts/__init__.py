"""Batch jobs for casts, artists and the artists each viewer has seen."""
