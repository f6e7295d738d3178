"""Structured Streaming jobs.

Each job is a function that returns a ``DataStreamWriter`` with its checkpoint location set. Call
``start()`` to run it continuously, or pass it to ``runner.catch_up`` to process the available data
and stop.
"""
