"""Structured Streaming versions of the extract and audit jobs.

Every stream reads landed files, keeps its progress in a checkpoint under
the shared folder, and runs with ``availableNow`` so one call consumes
whatever has landed and stops.  Restarting from the same checkpoint
continues where the last call ended.
"""
