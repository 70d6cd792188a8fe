"""Text corpus preprocessing for language model training.

Operators take documents with `doc_id` and `text` columns, or just a text column. They never
truncate text, and they accept extra columns with any name. The rest of the library does not depend
on this package.
"""
