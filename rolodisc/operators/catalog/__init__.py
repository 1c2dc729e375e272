"""Operators on the music catalogue. Each takes a mapping from table name to DataFrame.

A track has no artist of its own: every artist credited on an album is credited with all its tracks.
Duplicate junction table rows count once, except in results that count those rows themselves.
"""
