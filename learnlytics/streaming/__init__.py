"""Continuous jobs with Structured Streaming over the clickstream and payment events.

Each job takes a streaming DataFrame (any source: files landing in a folder, a
message bus) and a sink and checkpoint location, and returns the running query.
"""
