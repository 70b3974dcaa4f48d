"""Readers for landed tables and payloads, and sinks that write results."""
