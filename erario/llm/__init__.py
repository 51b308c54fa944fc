"""Operators that prepare a text corpus for training a language model.

A documents DataFrame has an integer ``doc_id`` and a ``text`` column; some operators also read
``lang`` or ``source``. :mod:`erario.llm.jobs` applies the operators to the tables in a source
directory. The rest of the library does not depend on this package.
"""
