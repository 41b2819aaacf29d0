"""Readers and writers at the edges: the topic dump, landed tables, delimited text."""
