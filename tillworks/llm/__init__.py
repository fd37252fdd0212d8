"""Operators that turn raw text and web pages into training data for language models.

All operators take DataFrames of documents with the columns ``doc_id`` (an integer) and ``text``,
and follow these conventions:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* A document is identified by ``(doc_id, text)``. Duplicate rows count as one document, and each
  receives its result. Rows that share only the id are distinct documents. Null ids sort first.
* Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.

This package is pickled by value and shipped with each task, so it does not need to be installed on
executors. Code that runs in a task must therefore not depend on other parts of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
