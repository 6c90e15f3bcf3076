"""Operators that prepare text corpora for training language models.

The rest of the library does not depend on this package. Unless an operator documents otherwise:

- Documents have an integer ``doc_id`` and a ``text``. Other columns are ignored, regardless of
  their names, and are dropped from the output.
- Null text is treated as an empty string, and text is never truncated.
- Every input row produces its own result, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
"""
