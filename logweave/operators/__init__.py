"""Reusable DataFrame transforms shared by the batch and streaming jobs."""
