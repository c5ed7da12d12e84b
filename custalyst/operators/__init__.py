"""DataFrame-to-DataFrame building blocks: cleaning, measures, ranking, versions, sessions."""
