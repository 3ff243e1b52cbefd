"""Structured Streaming jobs: newly landed monthly files, catalogue pages and image polls.

File streams read a landing folder with fixed schemas, oldest modification time first. Merges take
one file per micro-batch, so files are merged in arrival order; other jobs take several at once. The checkpoint remembers
which files were read, so a restarted query reads no file twice; each batch handler is
idempotent, so a batch replayed after a failure changes nothing twice. No watermark is set:
rows of any age are accepted, as the batch loads accept them.
"""
