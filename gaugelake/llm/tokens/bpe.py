"""Byte-level BPE encoding and decoding of whole documents, without a shuffle.

Token ids match those of the ``tokenizers`` library. Only the vocabulary is broadcast, so its file
size bounds the broadcast. Each task encodes its distinct words using a trie (see ``word_trie``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gaugelake.llm.common import arrays
from gaugelake.llm.common.documents import sanitize_text
from gaugelake.llm.common.tasks import Columns, map_batches, apply_text_udf
from gaugelake.llm.common.texts import Texts
from gaugelake.llm.tokens.vocabulary import Vocabulary
from gaugelake.llm.tokens.word_trie import Encoder

_IDS_PER_BATCH = 1 << 20


def encode(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, plus the round-trip ``decoded`` text if ``decode_again``.

    No special tokens are added, but any that appear in the text map to their ids. Null or empty
    text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Long texts are never truncated.
    Rows with null ids and duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def encode_texts(texts: Texts) -> Columns:
        ids, offsets = broadcast_encoder.value.encode(texts)
        decoded = (
            [broadcast_encoder.value.vocabulary.decode(ids, offsets)]
            if decode_again
            else []
        )
        return arrays.to_list_array(ids, offsets), *decoded

    schema = "ids array<int>" + (", decoded string" if decode_again else "")
    encoded_col = apply_text_udf(sanitize_text(), encode_texts, schema).alias("encoded")
    return docs.select("doc_id", encoded_col).select("doc_id", "encoded.*")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``ids``, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and an incomplete
    UTF-8 sequence is replaced with U+FFFD.
    """
    broadcast_vocabulary = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in arrays.iter_chunk_slices(
                arrays.flatten_list_array(batch["ids"])[1], _IDS_PER_BATCH
            ):
                texts = broadcast_vocabulary.value.decode(
                    *arrays.flatten_list_array(batch["ids"][row_slice])
                )
                yield batch["doc_id"][row_slice], texts

    ids_df = encoded_df.selectExpr("doc_id", "array_compact(ids) AS ids")
    return map_batches(ids_df, decode_batches, "doc_id long, text string")
