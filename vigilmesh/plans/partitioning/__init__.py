"""Partitioning of training records across clients and mini-batches."""
