"""Operators that prepare text corpora and vectors for model training.

Each module holds one operator with its general interface, and the job that
applies it to a whole stored table.
"""
