"""Operators that prepare a text corpus for training language models.

Every operator reads ``doc_id`` and ``text`` from a DataFrame of documents and ignores all other
columns, regardless of their names. Null text is treated as empty. The result has one row per input
row, including duplicates, so empty input produces empty output. Its first columns are ``doc_id``
and ``row_key``, a hash of id and text that distinguishes rows with a null or duplicate id. Use
``frames.keep_documents`` or ``frames.drop_documents`` to filter the documents by such a result. The
only exceptions are ``search``, which returns hits, and ``conversation_repair``, which reads turns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
