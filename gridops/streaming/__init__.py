"""Structured Streaming jobs. Each processes the available input or runs continuously, and resumes on restart."""
