"""Readers and writers for web sources, file storage and tables.

Writers never delete files and only replace them atomically, so an interrupted job loses no rows.
"""
