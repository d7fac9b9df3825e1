"""Data sinks: JSON envelope files, a receiver's HTTP API, and tables."""
