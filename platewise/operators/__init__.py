"""DataFrame-to-DataFrame operators of the nutrition engine."""
