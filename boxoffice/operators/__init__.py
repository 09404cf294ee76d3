"""DataFrame-in, DataFrame-out operators over a ticketing state."""
