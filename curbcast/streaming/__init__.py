"""Structured Streaming queries that incrementally update stored tables as files arrive.

Trips can arrive months late and some are dated decades in the future, so any watermark would drop valid
trips. These queries use no watermarks. They keep their state in the tables they maintain rather than in
an unbounded state store, and every micro-batch can be replayed without double counting.
"""
