"""DataFrame transformations.

These modules are table-agnostic. ``catalog``, ``directory`` and ``models`` build on them.
"""
