"""Search interest per market and keyword, over time and by region."""
