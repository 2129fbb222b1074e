"""Structured Streaming loaders: snapshot histories and append-only histories."""
