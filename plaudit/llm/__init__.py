"""Operators that turn a raw corpus into training data for language models.

Each module defines one Spark job. ``kernels`` contains the vectorized code that runs in their tasks, and
``queries`` applies the jobs to a data directory. Nothing else in the library depends on this subpackage.
"""
