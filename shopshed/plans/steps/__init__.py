"""Individual discovery and evaluation steps exposed as standalone jobs, for tracing how a value is derived.

Each job runs the same operators as the full pipeline over all scenarios in the input tables and returns one
intermediate result.
"""
