"""Training the intrusion detector."""
