"""Preparing text corpora for language-model training: quality, duplicates,
decontamination, personal data, chat formatting, token files and packing."""
