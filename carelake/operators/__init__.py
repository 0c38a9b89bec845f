"""DataFrame-to-DataFrame operators of the claims warehouse."""
