"""Structured Streaming jobs. Each run processes all available input, and the next resumes from the checkpoint.

No job sets a watermark: price corrections can arrive days or years late and must not be dropped.
"""
