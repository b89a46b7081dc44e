"""Structured Streaming versions of the incremental jobs.

Each job reads a landing folder as a stream with a declared schema, keeps its
progress in a checkpoint under the shared checkpoint root, and writes its
tables so that a replayed micro-batch adds nothing: appends are keyed and
skip keys already stored, or go through the exactly-once file sink.
"""
