"""Profiling and audit reports on raw feed data before it is loaded."""
