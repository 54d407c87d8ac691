"""Structured Streaming jobs: checkpointed micro-batch landing, stateful cut-offs,
de-duplication, windowed counts and file rolling."""
