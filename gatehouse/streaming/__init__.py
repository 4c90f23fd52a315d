"""Structured Streaming jobs: continuous envelope load and attempt counting."""
