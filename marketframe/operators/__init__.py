"""DataFrame operators: curation, cleaning, returns, streaks, sectors, similarity and sampling."""
