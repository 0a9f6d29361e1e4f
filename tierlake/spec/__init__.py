"""Ingestion driven by a JSON spec: read, preprocess, validate, load to a branch and merge."""

__all__ = []
