"""Batch jobs that read input paths, apply operators and publish the results."""
