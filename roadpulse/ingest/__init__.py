"""Validation and ingestion of poll responses, topic messages and camera loads."""
