"""Preparing text corpora for language-model training: scoring, cleaning, de-duplication,
tokenising and packing, each as a Spark job over a table of documents."""
