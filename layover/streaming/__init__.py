"""Streaming jobs. Each checkpoints its progress, so a restart neither loses nor duplicates output."""
