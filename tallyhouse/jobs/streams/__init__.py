"""Streaming jobs that replay stored tables in several batches, restarting for each batch."""
