"""Data ingestion: planning requests, fetching pages, and parsing responses into observations."""
