"""Operators for preparing language-model training text.

Every module holds one operator with its own general interface, and a thin job
``name(spark, data_dir)`` that applies it to a whole table.

======================  ==========================================================
``toxicity``            severity of toxic text by ordinal regression
``near_duplicates``     near copies by weighted MinHash signatures
``warc``                Zstandard web archives: writing, reading, validation
``mixing``              copies per document so that sources reach target weights
``decontaminate``       benchmark passages inside documents
``language_model``      log-probability of texts under a byte-context trie
``host_reputation``     page verdicts from rules and shrunken host outcomes
``vector_search``       exact nearest vectors by inner product
``token_files``         token ids in packed binary files
``html_text``           main text of web pages
``lexical_search``      best documents for a text by its terms
``packing``             token pieces packed into as few sequences as possible
``prefix_trie``         shared beginnings of conversations
======================  ==========================================================
"""
