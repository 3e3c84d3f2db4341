"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Its operators take documents with ``doc_id`` and
``text`` columns. Added columns overwrite any of the same name; all other columns are preserved.
"""

from bestiary.session import ship_modules_with_tasks

ship_modules_with_tasks(__name__)
