"""Operators that turn a crawl or a document collection into training data for language models.

Most take a DataFrame of documents with an integer `doc_id` and a `text` column. Words are
delimited by ASCII whitespace, and null text is treated as empty. Columns added by an operator
overwrite input columns of the same name.
"""
