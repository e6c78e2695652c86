"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, tokenise, pack and shard."""
