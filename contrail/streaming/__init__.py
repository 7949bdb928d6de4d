"""Structured Streaming jobs over delivered flight files.

``feed`` reads a landing folder as a stream and accepts each file's first delivery,
``outputs`` turns accepted lines into parsed rows, running totals and flight corrections,
``windows`` counts departures in event-time windows under a watermark, and ``jobs`` runs
them incrementally from a checkpoint.
"""
