"""Text preprocessing for LLM training.

=================== ===================================================================================
``token_counts``    Token counting, cached by content hash and tokenizer hash.
``language``        Hierarchical language identification: language family first, then language.
``chat``            Conversations rendered once per participant, with loss masks.
``near_duplicates`` Near-duplicate clustering with ``probminhash`` signatures and exact verification.
``repetition``      Repetition-based quality filters using a suffix array.
``toxicity``        Toxicity scoring with a weighted ``lexicon``, extensible from labelled documents.
``mixing``          Source mixing to target weights, sharded into fixed-size blocks.
``decontamination`` Benchmark contamination detection with ``cgk`` embeddings and exact edit distance.
``licenses``        License notice detection with a paragraph classifier and template verification.
``pii``             PII detection using patterns, checksums and context, followed by redaction.
=================== ===================================================================================

Operators take and return DataFrames. They select only the columns they need, so extra columns cannot cause name
collisions, and they treat null text as empty. ``queries`` runs each operator on a directory of input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
