"""Warehouse setup and ingestion of the two feeds."""
