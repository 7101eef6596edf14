"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or texts;
``queries`` applies the operators to whole tables with production settings.
"""
