"""Mixture and tokenization settings shared by the predefined reports and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.checkpoints import new_checkpoint_path
from termlake.llm.mixing import MixtureLevel, MixtureConfig
from termlake.llm.token_shards import read_all_tokens, write_token_shards

TOKENIZER_NAME = "byte_bpe_50k.json"

# Map each source to a domain. Uncurated sources default to web.
DOMAIN_SQL = """
    CASE WHEN source IN ('src1', 'src2', 'src3') THEN 'books'
         WHEN source IN ('src4', 'src5', 'src6', 'src7', 'src8') THEN 'news'
         ELSE 'web' END
"""

MIXTURE_LEVELS = (
    MixtureLevel(DOMAIN_SQL, {"web": 0.5, "news": 0.3, "books": 0.2}),
    MixtureLevel(
        "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default_weight=0.02
    ),
    MixtureLevel("source"),
)

UPSAMPLED_MIXTURE = MixtureConfig(MIXTURE_LEVELS, corpus_share=1.0, max_epochs=3)
# Token shards store each document once, so their input mixture is sampled without replacement.
SINGLE_EPOCH_MIXTURE = MixtureConfig(MIXTURE_LEVELS, corpus_share=0.75, max_epochs=1)


def export_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token shards and read them back, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``folder`` defaults to a new path under the cluster's shared checkpoint directory. ``tokenizer_file`` defaults to
    the byte-level BPE tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    shards = write_token_shards(
        docs, folder or new_checkpoint_path(spark, "tokens"), tokenizer_file
    )
    return read_all_tokens(spark, shards).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
