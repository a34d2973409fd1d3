"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and tokenisation.

*Documents* are rows with an integer `doc_id` and a `text`; *pages* have a `page_id`, a `url` and `html`. Unless its
docstring says otherwise, an operator returns one row per input row, with its result columns appended. Other columns
pass through unchanged, regardless of name, except that a result column replaces an input column of the same name.
Duplicate rows produce duplicate results, and empty input produces an empty table with the full schema.
"""
