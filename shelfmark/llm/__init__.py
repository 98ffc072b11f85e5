"""Prepare text corpora for language-model training: count, score, filter, deduplicate, format and mix.

The operators share these conventions:

- A document is identified by its integer ``doc_id`` and its ``text``. Duplicate rows get identical results, one per
  row. A null id is a valid id and sorts last. A null text is treated as empty.
- Invalid UTF-8 bytes never fail a job. Operators that decode a text read them as U+FFFD.
- A word is a run of characters other than the ASCII space, tab and line breaks.
- Extra input columns never affect an operator. If it returns the input columns, its result columns replace those of
  the same name.
- Reused intermediate results are materialized under ``spark.checkpoint.dir``, so losing an executor reruns only its
  tasks.
"""
