"""Readers and writers: point lines, saved model files, point versions, requests."""
