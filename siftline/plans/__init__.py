"""Batch jobs that combine sources, operators and sinks, and are safe to rerun if interrupted."""
