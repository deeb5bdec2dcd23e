"""Preparing large text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`quaisense.llm.jobs` runs
the operators on the tables of a data folder.
"""
