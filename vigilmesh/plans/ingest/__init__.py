"""Jobs that load and validate delivered connection files."""
