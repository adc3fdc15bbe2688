"""Operators that prepare text corpora for training language models: secret
scanning, URL filtering, toxicity scoring, tokenising, deduplication,
fingerprints, sharding, decontamination and chat formatting."""
