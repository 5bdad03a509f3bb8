"""Text corpus preparation for LLM training: scoring, filtering, deduplication and packing.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They read only
the columns they explicitly reference, so other columns can have any name. No other part of the library
imports this package.
"""

from debtlens.session import register_module_by_value

register_module_by_value(__name__)
