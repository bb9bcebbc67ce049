"""Batch jobs and end-to-end pipelines that compose sources, operators and streams."""
