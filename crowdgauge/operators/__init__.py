"""Dataset-agnostic DataFrame transformations.

All operators stay distributed under data skew, where one key accounts for a large share of rows.
"""
