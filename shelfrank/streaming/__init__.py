"""Structured Streaming queries that keep the behavior log and the online features up to date."""
