"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, scoring, counting and packing of documents, as Spark jobs."""
