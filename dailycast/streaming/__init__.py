"""Structured Streaming jobs over landed files: feed validation, the daily update, alerts, latest forecasts.

Each job reads a landing folder as a file stream with a declared schema,
keeps its progress in a checkpoint under the warehouse, and writes through
``foreachBatch`` with keyed or per-batch idempotent writes, so a replayed
micro-batch after a failure changes nothing.
"""
