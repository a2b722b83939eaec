"""Structured Streaming jobs over flight drop files.

A landing folder receives drop files; each file (or group of files with the
same arrival time) is one micro-batch, read in arrival order. Event time is
the scheduled departure hour. Late rows are those at or before the
watermark, the largest event time of all earlier batches minus 48 hours.
"""
