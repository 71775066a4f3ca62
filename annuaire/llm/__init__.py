"""Operators that prepare document collections for language-model training.

Each module holds one operator with its own general interface;
:mod:`annuaire.llm.queries` applies them to whole tables.
"""
