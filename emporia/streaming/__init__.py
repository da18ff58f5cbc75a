"""Structured Streaming jobs over tracker files (see ``emporia.streaming.events``)."""
