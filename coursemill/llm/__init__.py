"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator; ``queries`` applies them to the tables of a corpus
folder. The operators take and return DataFrames and share the helpers in
``stages`` (written intermediate tables), ``tokens`` (token ids of whole texts),
``blocks`` (groups compared in blocks of bounded size) and ``components``
(connected components of links).
"""
