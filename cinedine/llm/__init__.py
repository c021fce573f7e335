"""Preparing text corpora for language-model training.

Each module is one operator on DataFrames: ``quality``, ``mixing``,
``revisits``, ``toxicity``, ``private_data``, ``boilerplate``, ``leaks``,
``near_copies``, ``shingle_join``, ``articles``, ``tokens``, ``dialogues`` and
``clusters``.  ``jobs`` applies them to the tables of a folder.
"""
