"""LLM training data preparation: filtering, near-duplicate removal, decontamination and tokenization.

The rest of the library doesn't depend on this package. See the package's ``README.md`` for an overview of the
operators. Their docstrings describe how nulls, ties and duplicate rows are handled. In addition, for all operators:

* texts are never truncated, and empty strings are treated like nulls;
* empty input produces an empty result with the usual schema;
* extra columns, whatever their names, are ignored, or passed through unchanged when full rows are returned.
"""
