"""DataFrame-to-DataFrame steps: parsing, sessionizing, reports, ranking, history, merging."""
