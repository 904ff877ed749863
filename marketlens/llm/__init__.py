"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Texts are worked on inside Spark
tasks in byte-bounded slices, so a task's memory does not depend on how many
or how long the documents are. ``jobs`` holds the ready-made jobs over the
``documents``, ``pages`` and ``benchmark`` tables.
"""
