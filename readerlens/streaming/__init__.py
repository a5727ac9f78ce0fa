"""Incremental jobs over the event export read as a stream."""
