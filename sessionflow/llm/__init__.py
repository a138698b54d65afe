"""Text preparation for language-model training: scoring, filtering, deduplication and packing.

The operators take `documents`, a DataFrame with an integer `doc_id` and a `text` column. They all
treat null text as empty, replace invalid UTF-8, and ignore extra columns regardless of their names.
Filters preserve the input schema.
"""
