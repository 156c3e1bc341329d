"""Readers and writers for CSV deliveries and exports, input tables, and versioned outputs."""
