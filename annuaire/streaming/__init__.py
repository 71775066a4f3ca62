"""Structured Streaming versions of the jobs, with checkpointed progress and exactly-once sinks."""
