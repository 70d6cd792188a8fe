"""A word unigram model with additive smoothing, as a baseline for other language models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.llm.arrays import TextUnits, split_words
from tallyhouse.llm.counting import count_units
from tallyhouse.llm.scoring import CountModel
from tallyhouse.storage.workspace import checkpoint

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""


def fit_unigram(docs: DataFrame, smoothing: float = 0.1) -> CountModel:
    """Fit a unigram model on the `text` column, adding one end token per row.

    Null texts are treated as empty. Words are split on ASCII whitespace, and A-Z is lowercased.
    All out-of-vocabulary tokens share one extra vocabulary entry.
    """
    counts = checkpoint(count_units(docs, _tokenize, StringType()))
    n_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()

    def log_prob(count: Column) -> Column:
        return F.log10((count + smoothing) / (n_tokens + smoothing * (vocab_size + 1)))

    return CountModel(
        split=_tokenize,
        seen=counts.withColumn("log_prob", log_prob(F.col("count"))),
        price_unseen=lambda tokens: tokens.withColumn("log_prob", log_prob(F.lit(0))),
    )


def _tokenize(texts: pa.Array) -> TextUnits:
    words = split_words(texts)
    values = pa.concat_arrays([words.values, pa.repeat(_END_TOKEN, len(texts))])
    return TextUnits(values, np.append(words.owners, np.arange(len(texts))))
