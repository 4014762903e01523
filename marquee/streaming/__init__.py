"""Structured Streaming jobs over folders of arriving rating and tag files.

Every job keeps its progress in a checkpoint folder next to its output, so a
restarted job resumes where it stopped: it neither loses nor repeats lines.
"""
