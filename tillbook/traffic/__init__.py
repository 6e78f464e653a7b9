"""Clickstream analytics on the event history: audiences, sessions, purchases and navigation."""
