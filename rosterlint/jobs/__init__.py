"""Batch jobs that read an input location and publish their outputs."""
