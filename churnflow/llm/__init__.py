"""Operators that prepare text corpora for training language models: duplicates, near duplicates,
tokens, benchmark leaks, licences, language-model scores, toxicity and quality."""
