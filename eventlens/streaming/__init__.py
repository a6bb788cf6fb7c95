"""Structured Streaming jobs: log ingest, running top hosts, running like counts, vote ingest and
the timed snapshot refresh.

Every query keeps its progress in a checkpoint under the shared folder. What a stream must remember
lives in the checkpointed state store (RocksDB) or, for log lines, in a small per-file index of
ingested line intervals. Sinks are Spark's exactly-once file sink or per-batch partitions that a
replayed batch rewrites, so a restart at any point neither loses nor repeats output.
"""
