"""Structured Streaming jobs: topic subscription, the prediction-log consumer
and the request-scoring stream."""
