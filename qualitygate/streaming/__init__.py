"""Structured Streaming jobs over landing folders: copies, replays, conflicts, daily counts, status."""
