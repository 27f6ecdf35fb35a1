"""Batch jobs, organised by subject area.

Each module contains DataFrame transformations and the jobs built from them.
A job is called as ``job(spark, data_dir, **settings)``; for the available settings, see
:class:`houselights.sources.workspace.Workspace`.
"""
