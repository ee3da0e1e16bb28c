"""DataFrame-to-DataFrame analytics over passages."""
