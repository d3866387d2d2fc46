"""Structured Streaming jobs: the Bronze file-stream load and the refresh
applied load by load as Bronze grows.  Both run with trigger(availableNow)
so they process what is there and stop, and both resume from their
checkpoint after a restart."""
