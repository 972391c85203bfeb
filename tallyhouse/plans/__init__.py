"""Pipelines that orchestrate sources, operators and sinks."""
