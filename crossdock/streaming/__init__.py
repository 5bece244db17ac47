"""Streaming jobs that process tables incrementally as new files arrive.

They have the same interface as the batch jobs. Each job checkpoints its progress in the output
folder, processes only new input, and returns all output produced so far.
"""
