"""Preparation of encoded, standardised training and test sets from connection records."""
