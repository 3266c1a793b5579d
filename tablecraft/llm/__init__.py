"""Operators for preparing language-model training data.

Each module is one operator with a general interface (a DataFrame and column
names in, a DataFrame out) and one job that applies it to a folder of tables:

- ``url_filter``: allow and block lists over hosts and paths.
- ``quality``: graded quality scores from rated documents.
- ``mixing``: document rates that bring domains to target shares.
- ``hash_forest``: approximate nearest neighbours by hash prefixes.
- ``attention_lm``: log-probabilities from a small causal attention model.
- ``simhash``: near-duplicate documents by fingerprint distance.
- ``decontaminate``: documents that repeat or paraphrase benchmark items.
- ``chat_format``: training text and loss spans for conversations.
- ``main_text``: the article text of web pages.
- ``warc``: web archives, written with revisits and read back verified.
- ``fill_in_middle``: texts rearranged for learning to fill in their middle.
- ``vector_duplicates``: near-duplicate vectors, one representative a group.
- ``vector_codes``: short codes for vectors from integer codebooks.

``words``, ``linear`` and ``frames`` hold what several of them share.
"""
