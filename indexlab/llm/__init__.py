"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to a folder of
tables: language identification, repeated-line removal, chat formatting,
benchmark decontamination, near-duplicate detection, source mixing, archive
audits, personal data, toxicity, quality rules, dataset manifests, token encoding and
embedding whitening.
"""
