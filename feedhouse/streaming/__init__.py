"""Streaming jobs that update tables as feeds arrive as Parquet files in a landing folder.

Crawled records can arrive weeks late, so no job uses a watermark and late data is never dropped. Each micro-batch is
written under its batch id, which makes replays after a restart idempotent.
"""
