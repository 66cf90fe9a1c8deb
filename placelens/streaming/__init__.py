"""Structured Streaming jobs over arriving posts.

``place_streams`` has the starters (``start_*``), which return a running
``StreamingQuery``, and the readers (``read_*``) of what they store.
``jobs`` runs each stream over a posts table to completion, for one-shot use.
"""
