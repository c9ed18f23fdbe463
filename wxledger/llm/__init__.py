"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator over a DataFrame of documents, pages or
conversations, and the job that applies it to a folder of tables:

- ``sharding``: balanced shards from a K-d tree over document metadata
- ``byte_bpe``: byte-level BPE encoding by a transducer, and streaming decoding
- ``line_quality``: word statistics and cross-document line frequency
- ``near_dedup``: near-duplicate classes from b-bit MinHash signatures
- ``token_files``: frequency-ranked token ids in variable-length coding
- ``warc``: WARC archives with a record index and coalesced range reads
- ``decontamination``: benchmark items found in documents despite edits
- ``preferences``: prompts and masked completions from preference pairs
- ``url_templates``: URL verdicts from rules and labelled path templates
- ``repeats``: long byte strings that occur more than once, removed
"""
