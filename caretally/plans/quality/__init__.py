"""Checks and repairs for the declared constraints, which file-based storage does not enforce."""
