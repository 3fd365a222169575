"""Operators that prepare a text corpus for training language models.

Each operator has its own module and requires only the packages that module imports:

- cleaning: ``repetition``, ``quality_model``, ``url_rules``, ``pii``
- deduplication: ``near_duplicates``, ``repeats``
- search: ``neighbour_graph``, ``graph_search``
- tokens: ``pieces``, ``packing``, ``token_store``

``corpus`` defines their shared input contract, and ``jobs`` applies them to tables.
"""
