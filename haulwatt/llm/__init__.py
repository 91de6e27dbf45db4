"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and a null ``doc_id`` is passed through;
- each text is processed whole regardless of length, so it must fit in a task's memory;
- every input row gets its own result, including duplicate rows;
- other columns are never read, and an output column replaces an input column of the same name;
- empty input produces an empty result with the usual schema.
"""
