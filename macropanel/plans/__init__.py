"""Batch jobs that load and maintain the stored tables."""
