"""Structured Streaming jobs: continuous, restartable landing of raw delivery lines."""
