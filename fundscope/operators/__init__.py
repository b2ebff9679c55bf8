"""DataFrame -> DataFrame operators: cleaning, summaries, features, similarity, drill-down, distributions, network, merges."""
