"""Structured Streaming versions of the catalogue jobs.

Every stream reads an input table folder with the file source, keeps its
progress and state in a checkpoint location under the session's checkpoint
folder, and writes its results with idempotent per-batch writes, so a
stopped query restarts without losing or repeating rows.  `run(...)`
drains the available input (`trigger(availableNow=True)`), which is how a
scheduled refresh uses them; the same queries run continuously with a
processing-time trigger.
"""
