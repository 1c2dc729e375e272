"""Operators on the client directory: the ``directory_clients`` and ``phones`` tables."""
