"""Structured Streaming jobs that process files as they arrive.

None of the jobs sets a watermark. An old version of a report can arrive years late and must still
be processed, so state is kept indefinitely in RocksDB or a stored table, never on the heap.
"""
