"""Text corpus preparation for language models: extraction, filtering, deduplication, mixing, tokenisation and search.

The rest of the library does not depend on this package. Every operator takes its input column names as parameters
and works on internal copies of those columns, so other input columns cannot cause name collisions.
"""
