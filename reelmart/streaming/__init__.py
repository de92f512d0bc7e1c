"""Structured Streaming jobs that incrementally update a published table.

Each takes `(spark, source, output)`, processes the available files and returns the table. Rerun
with the same `output`, it resumes from its checkpoint. With an `interval`, such as "1 minute", it
polls for new files until stopped; `files_per_batch` limits the size of a micro-batch.

Arbitrarily late data is accepted, so no job uses a watermark, and no state is kept on the heap.
"""
