"""DataFrame-to-DataFrame analytics operators, grouped by product area."""
