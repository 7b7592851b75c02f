"""The jobs on Structured Streaming: checkpointed, resumable and retry-safe."""
