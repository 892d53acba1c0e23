"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame transformations, and ``jobs`` applies them to a directory of tables.
``kernels`` contains the NumPy routines that tasks run on their partitions. Nothing else in the
library depends on this package.
"""
