"""Readers for the event and configuration tables, batch and streaming."""
