"""Readers and writers for input tables, CSV files, daily drops, output tables and scratch space."""
