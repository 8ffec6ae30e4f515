"""Text corpus preprocessing for language model training.

The operators are ``extraction``, ``quality_rules``, ``line_quality``, ``language_id``, ``simhash``,
``decontamination``, ``licenses``, ``bpe``, ``token_counts`` and ``token_store``. ``queries`` applies each to the input
tables. Nothing else in the library depends on this package.
"""
