"""Persistent state and its workflows: the master table, its index, and end-to-end resolution."""
