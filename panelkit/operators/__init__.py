"""DataFrame-to-DataFrame operators: reshape, clean, join, aggregate, window, graph, statistics, models."""
