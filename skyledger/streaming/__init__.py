"""Checkpointed streaming queries that keep a store's tables up to date."""
