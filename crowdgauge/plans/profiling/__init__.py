"""Table profiling: data types, summary statistics, distributions and drift."""
