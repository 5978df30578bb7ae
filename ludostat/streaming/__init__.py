"""Structured Streaming jobs for arriving catalog files and player-count samples."""
