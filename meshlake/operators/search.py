"""Word index over the channel history.

The index lists, per gateway, channel and word, the messages that hold the word.  A frequent word
has one row per slice of message numbers, so no row and no task grows with the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshlake.operators.messages import messages_dedup

#: Message numbers in a slice of the index.
INDEX_SLICE = 1_000_000
WORD = r"[\p{L}\p{M}\p{N}]+"
TERM = ["gateway_id", "channel_name", "word"]


def words(text: Column) -> Column:
    """Distinct lower-case words of a text: longest runs of letters, combining marks and numbers."""
    # At the end of a word a capital sigma would become another letter than within it.
    lowered = F.lower(F.translate(text, "Σ", "σ"))
    return F.array_distinct(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)))


def message_postings(messages: DataFrame, slice_size: int = INDEX_SLICE) -> DataFrame:
    """Index rows: ``seqs`` are the messages of a ``slice`` that hold the word, in ascending order."""
    listed = messages_dedup(messages).filter(F.col("channel_name") != "")
    found = listed.select("gateway_id", "channel_name", "seq", F.explode(words(F.col("text"))).alias("word"))
    return found.groupBy(*TERM, F.floor(F.col("seq") / slice_size).alias("slice")).agg(
        F.array_sort(F.collect_list("seq")).alias("seqs"))


def messages_with_word(index: DataFrame, gateway_id: int, channel: str, word: str) -> DataFrame:
    """Numbers of the messages of a channel that hold the word, whatever its case."""
    wanted = words(F.lit(word))[0]
    return index.filter((F.col("word") == wanted) & (F.col("gateway_id") == gateway_id)
                        & (F.col("channel_name") == channel)).select(F.explode("seqs").alias("seq"))


def whole_postings(index: DataFrame) -> DataFrame:
    """One row per gateway, channel and word with all its messages."""
    slices = F.array_sort(F.collect_list(F.struct("slice", "seqs")))
    return index.groupBy(*TERM).agg(F.sum(F.size("seqs")).alias("messages"), slices.alias("_slices")).select(
        *TERM, "messages", F.flatten("_slices.seqs").alias("seqs"))
