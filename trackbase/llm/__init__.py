"""Preparing documents for training language models, as Spark jobs.

Each module holds one operator with its own general interface (column names,
thresholds and models are parameters) and, at its end, the job that applies it
to the whole ``documents`` or ``pages`` table under a root folder.
"""
