"""Text corpus preparation for language model training.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. `queries`
applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""
