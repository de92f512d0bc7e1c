"""Batch jobs: functions of `(spark, source, output)` that publish tables and return the main one.

Inputs are never modified. Each run atomically publishes a new version to `output`; read it with
`reelmart.read_published`. Without `output`, the tables exist only for the application's lifetime.
A few functions only preview one step of a job; they take no `output` and publish nothing.
"""
