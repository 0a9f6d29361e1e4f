"""Data sources and sinks: CSV, JSON, databases, the landing folder and generated sample data."""
