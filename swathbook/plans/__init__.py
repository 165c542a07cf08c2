"""Batch jobs that write to the archive: backfill, sync, publish, index and the scheduled refreshes."""
