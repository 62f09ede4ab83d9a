"""Operators that turn a raw text corpus into training data for language models.

All operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column, and follow these rules:

* Null text is treated as an empty string. Long texts are never truncated.
* Empty input produces empty output.
* Every row gets its own result, including duplicate rows and rows with null or non-unique ids.
* Other columns are never read. Columns added by an operator overwrite input columns of the same name.
* Words and n-grams are compared by their 64-bit hashes.
"""
