"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``veloscope.llm.jobs`` applies them to
the tables of a folder. Words are runs of characters other than ASCII white space, and only the
letters A-Z are lower-cased, unless an operator says otherwise.
"""
