"""Operators that prepare text corpora for training language models: quality
rules, de-duplication, personal data, language, token counts, mixing,
benchmark decontamination and language-model scores."""
