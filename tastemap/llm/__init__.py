"""Operators that turn raw pages, texts and embeddings into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; vectors have an integer ``vec_id`` and an ``embedding``.
An id identifies one document or vector, so rows with the same id are assumed to be duplicates. Operators
that add columns overwrite existing columns of the same name and preserve all others.

Nothing else in the library depends on this package.
"""

from tastemap.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
