"""Serving layer for the traffic dashboard and its API."""
