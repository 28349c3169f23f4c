"""Structured Streaming forms of the clean-up and feature jobs."""
