"""Structured Streaming jobs that update tables incrementally as raw files arrive.

Each run processes all files added since the last run with the same ``output_dir`` and returns the
stored result. Rows may arrive weeks late and must not be dropped, so no job sets a watermark.
State is kept in RocksDB or in the jobs' own tables, never on the executor heap.
"""
