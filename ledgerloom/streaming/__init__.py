"""Structured Streaming versions of the ingest jobs.

Each job reads a table as a stream of arriving files, keeps its progress in
a checkpoint folder on shared storage and writes to a sink that stays
correct when a micro-batch is replayed after a failure. Run with the default
``available_now`` trigger the job processes everything that has arrived and
stops, so it can be scheduled like a batch job and resumed later.
"""
