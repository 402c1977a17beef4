"""Structured Streaming jobs that ingest files from a landing directory.

Sale dates can be weeks late or wrong by years, and those lines must still be counted, so watermarks cannot be used.
State that must be retained indefinitely is kept in bucketed tables instead of the state store. This also preserves
adaptive query execution (AQE), which stateful queries disable and which handles join skew from high-volume customers.
"""
