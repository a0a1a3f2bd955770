"""Readers for stored tables, landed CSV lines and the message landing."""
