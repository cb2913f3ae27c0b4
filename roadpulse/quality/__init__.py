"""Data quality audits for the collectors, the topic and the store."""
