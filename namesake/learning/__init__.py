"""Supervised and unsupervised methods for evaluating and improving retrieval and the judges."""
