"""Operators that prepare text for training language models: cleaning, scoring, de-duplication and tokenizing."""
