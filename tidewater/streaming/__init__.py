"""Structured Streaming jobs for the geofenced post capture."""
