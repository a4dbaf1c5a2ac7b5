"""Operators that prepare large text corpora for training language models.

Nothing else in the library imports this subpackage. Each module is one operator; the shared
helpers are ``words`` (words and their hashes from Arrow columns), ``pieces`` (token ids with a
published tokenizer), ``components`` (connected components) and ``stored`` (tables kept in the
shared work folder). ``jobs`` applies every operator to whole tables.
"""
