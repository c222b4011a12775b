"""Structured Streaming jobs over files landing in a folder.

Every job reads its landing folder with the table's declared schema, keeps its
progress and operator state under a checkpoint location, and writes to a sink
that tolerates a micro-batch being replayed after a restart: file sinks commit
through their own log, and the keyed result stores and batch logs only ever
append, collapsing a replayed batch when they are read.
"""
