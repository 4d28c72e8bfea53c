"""Audit and maintenance jobs for the warehouse tables."""
