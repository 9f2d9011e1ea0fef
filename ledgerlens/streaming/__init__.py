"""Structured Streaming jobs: daily activity, last activity per customer, fraud alerts."""
