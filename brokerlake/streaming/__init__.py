"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive in a directory.

Calls can arrive months late and must never be dropped, so a watermark could never evict state. Each job therefore
keeps its state in stored tables, and each micro-batch reads only the part that it affects.
"""
