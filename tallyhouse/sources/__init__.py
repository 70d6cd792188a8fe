"""Data sources: stored tables, raw API pages, landing folders and paginated sources."""
