"""Data profiling of source tables ahead of downstream processing."""
