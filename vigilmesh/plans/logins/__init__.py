"""Jobs that load, clean, profile and model the login log."""
