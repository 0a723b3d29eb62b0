"""Structured Streaming jobs: files routed, scored and fanned out as they arrive."""
