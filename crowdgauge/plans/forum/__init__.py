"""Forum post normalisation, export, upvote statistics and text analysis."""
