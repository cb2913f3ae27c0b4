"""Enrich readings with the other feeds: roads, incidents, weather and the remaining topics."""
