"""Count tokens per document for token budgets and context limits."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.llm.expressions import text_or_empty
from harborspark.llm.tokenization import Vocabulary, vocabulary_path


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, max_tokens: int = 1024
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``max_tokens`` tokens).

    ``tokenizer_path`` points to a .json or .model file. Counts match the tokenizer's own library
    without BOS/EOS tokens, truncation or padding. Texts are encoded in batches balanced by byte
    size, with long texts split at safe boundaries. Only the counts are returned to the JVM, and no
    shuffle is required.

    Null or empty text has 0 bytes and 0 tokens. Rows are counted independently, including
    duplicates. Invalid UTF-8 bytes are tokenized as replacement characters.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path or vocabulary_path())

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for texts in batches:
            yield pa.array(encoder.lengths(texts), pa.int64())

    counts_df = docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": token_count(F.make_valid_utf8("text")),
        }
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > max_tokens)
