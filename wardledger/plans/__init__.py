"""Batch jobs that read from a staging folder and write warehouse tables."""
