"""Prepare text corpora for language-model training: filtering, deduplication, packing and output.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as empty, and stays null in outputs that include the text.
* Texts are loaded in full regardless of length. A task needs up to 100 bytes per character of its longest text.
* ``doc_id`` may be null or duplicated. Documents are identified by id and text together, so rows with the
  same id but different text are distinct. Each operator documents how it handles duplicates on both columns.
* Empty input produces an empty result with the usual schema.
* Extra columns do not affect the result, regardless of their names. When an operator passes input columns
  through, result columns overwrite those with the same name.
"""

from adhorizon.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
