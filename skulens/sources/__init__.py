"""Readers (tables, line files, JSON documents) and writers."""
