"""Read-only reports over a staging folder."""
