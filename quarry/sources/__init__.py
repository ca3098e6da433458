"""Readers and writers: CSV sales lines, text and image folders, result export."""
