"""Structured Streaming versions of the registry jobs.

Streams keep their progress in a checkpoint under the shared checkpoint
folder, and every sink is idempotent per micro-batch (a batch's output goes
to a folder named by its batch id and is overwritten on replay), so a
restart neither loses nor repeats work.
"""
