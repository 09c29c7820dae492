"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a job that runs it
over a folder of input tables.  Nothing outside this subpackage imports it.
"""
