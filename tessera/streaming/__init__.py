"""Structured Streaming jobs: continuous forms of the keyed loads and running
aggregates.  Progress and state live in a checkpoint folder on the shared file
system, so a restarted query resumes where it stopped."""
