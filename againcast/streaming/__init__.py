"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

Late events are never dropped, so no job sets a watermark.
"""
