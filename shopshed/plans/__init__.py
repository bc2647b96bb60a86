"""Job entry points. Each takes a SparkSession and the location of the input tables, and returns its result.

Jobs that write output or use saved scenarios also take ``out_dir``, the workspace. If omitted, they use a new
scratch directory, which suits a trial run. All jobs are idempotent and can be rerun after an interruption.
"""
