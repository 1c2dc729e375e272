"""Models that are fitted with aggregations and applied with joins.

Model parameters grow with the data, so they are stored in DataFrames.
"""
