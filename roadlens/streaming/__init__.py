"""Streaming versions of the detectors and the jobs that run them."""
