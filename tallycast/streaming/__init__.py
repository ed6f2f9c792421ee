"""Structured Streaming jobs that incrementally update each product's tables as files arrive in a directory.

Late data is never dropped, and a stopped job resumes from the checkpoint in its output directory.
"""
