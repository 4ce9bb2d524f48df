"""Data sources and sinks: exports, CSV files, deliveries, lake tables and databases."""
