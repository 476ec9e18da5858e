"""Operators that turn a raw text corpus into training data for language models.

Nothing else in Earshot depends on this package. See ``README.md`` in this directory for an
overview.
"""

from earshot.functions.batches import register_pickle_by_value

register_pickle_by_value(__name__)
