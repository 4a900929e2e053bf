"""Batch jobs that write data: publishing, validation, catch-up, merges and compaction."""
