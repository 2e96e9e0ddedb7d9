"""Structured Streaming jobs of the live scorer.

Each stage is one streaming query with its own checkpoint that writes a
durable table; the next stage reads that table as a stream.  Sinks write one
partition per micro-batch (``batch=<id>``) and replace it on replay, so a
restarted query neither loses nor repeats output.
"""
