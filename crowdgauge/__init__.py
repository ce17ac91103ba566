"""Audience analytics on Spark: player logs, search interest, forum posts and table profiles."""

__version__ = "0.1.0"
