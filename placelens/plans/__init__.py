"""Whole jobs: the batch place tables, daily upserts, and the query entry functions."""
