"""Readers and writers: uploaded lines, typed records, text exports."""
