"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` or ``conversations``
DataFrame; ``queries`` applies them to a folder of tables.  The operators run
Python on executors, so the package must be importable there (installed, or
passed with ``--py-files``).
"""
