"""Structured Streaming detector: subscribe, score, route and monitor."""
