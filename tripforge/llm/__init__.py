"""Operators for preparing text corpora: cleaning, de-duplication, scoring
and tokenisation of documents at corpus scale."""
