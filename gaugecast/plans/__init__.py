"""Predefined jobs and queries over a directory of input tables.

Each takes `(spark, data_dir)` plus keyword options and returns its main result. Jobs that accept
`output_dir` write that result and any auxiliary reports there. If it is omitted, they write to a
scratch directory that exists for the lifetime of the application.
"""
