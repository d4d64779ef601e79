"""Readers and writers. All reads use an explicit schema, and all paths are passed as arguments."""
