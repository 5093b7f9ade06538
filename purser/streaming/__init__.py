"""Structured Streaming jobs. Each can be stopped at any time and resumes from the checkpoint in its output folder."""
