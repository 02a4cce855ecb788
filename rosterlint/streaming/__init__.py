"""Structured Streaming jobs.

Each `start_*` function takes a stream and a folder for its outputs and checkpoint. Restarting with
the same folder resumes with exactly-once semantics. `every` sets the trigger interval (such as
"5 minutes"); if it is omitted, the query processes all available data and stops.
"""
