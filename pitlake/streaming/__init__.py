"""Structured Streaming jobs: price updates, filing ingestion, request answering.

Each job reads landed files as a file stream and writes every micro-batch
with ``foreachBatch`` into replaceable store units (a ticker bucket, a
source quarter, a micro-batch partition).  A replayed micro-batch after a
restart rewrites the same units with the same content, so restarting from
the checkpoint neither loses nor duplicates rows.
"""
