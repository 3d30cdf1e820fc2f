"""Predicting attack categories with a saved model."""
