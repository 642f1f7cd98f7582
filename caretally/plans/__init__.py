"""Batch jobs, organized by subject area.

Each module defines its logic as functions over DataFrames, a star schema or a warehouse, followed
by the reports that run that logic on a data directory.
"""
