"""Preparing text corpora for training language models: filtering, de-duplication, decontamination and mixing.

Each module holds one operation as functions over DataFrames, and a job that applies it to the
tables below a data folder. Nothing else in the library imports this subpackage.
"""
