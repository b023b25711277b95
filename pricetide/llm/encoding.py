"""BPE encoding and decoding, with a precomputed lexicon of frequent words to speed up encoding.

Spark counts all words in the corpus. The most frequent ones are compiled, with their token ids,
into a transducer that executors memory-map. Other words are BPE-encoded on the fly, so the lexicon
affects only performance, never the resulting ids.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, octet_length

from pricetide.llm.batches import flatten_binary_array, build_binary_array, iter_slices
from pricetide.llm.bpe import ID_TYPE, Vocabulary, pack_ids
from pricetide.llm.documents import select_id_and_text
from pricetide.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from pricetide.llm.scratch import Scratch
from pricetide.llm.splitting import WordSplitter
from pricetide.runtime import ensure_shared_folder
from pricetide.sources.filesystem import Folder

LEXICON_WORDS = 100_000


def build_lexicon(
    docs: DataFrame,
    tokenizer_path: str,
    max_words: int = LEXICON_WORDS,
    folder: str | None = None,
) -> str:
    """Compile the ``max_words`` most frequent words into a new file, breaking ties alphabetically.

    Returns the file's path in ``folder``, which defaults to the shared folder. Empty input produces
    an empty lexicon, which can still be used to encode any text.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    word_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(
            partial(_count_words, vocabulary.splitter), "word string, uses long"
        )
        .filter(octet_length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    with Scratch(spark) as scratch:
        words = _most_frequent_words(scratch.save(word_counts), max_words)
    entries = zip(
        words.cast(pa.binary()).to_pylist(), vocabulary.encode_words(words).to_pylist()
    )
    target = Folder(spark, folder or ensure_shared_folder(spark))
    name = f"{uuid.uuid4().hex}.lexicon"
    target.publish_bytes(name, compile_lexicon(dict(entries)))
    return target.path_of(name)


class Codec:
    """Encodes and decodes exactly as the tokenizers library does, adding no special tokens.

    ``lexicon_path`` must come from ``build_lexicon`` with the same tokenizer. Each input row maps
    to one output row, without a shuffle; ``ids`` is binary with one little-endian uint32 per id.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, lexicon_path: str):
        self._vocabulary = Vocabulary(tokenizer_path)
        if self._vocabulary.marks_word_ends:
            raise ValueError(
                "this tokenizer drops case and white space, so it cannot be decoded"
            )
        spark.sparkContext.addFile(lexicon_path)
        self._lexicon_name = lexicon_path.rsplit("/", 1)[-1]

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and ids. Null or empty text has no ids; special tokens map to their ids."""
        return _map_slices(
            select_id_and_text(docs), lambda texts: [self._encode(texts)], "ids binary"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode rows of doc_id and ids into doc_id and text.

        Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 bytes are
        replaced with U+FFFD.
        """
        df = encoded.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
        return _map_slices(df, lambda ids: [self._decode(ids)], "text string")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, ids and the text decoded from those ids, in a single pass."""

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = self._encode(texts)
            return [ids, self._decode(ids)]

        return _map_slices(
            select_id_and_text(docs), encode_and_decode, "ids binary, text string"
        )

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon.mapped(SparkFiles.get(self._lexicon_name))

    def _encode(self, texts: pa.Array) -> pa.BinaryArray:
        words = self._vocabulary.splitter.split(texts)
        in_lexicon, lexicon_ids = self._lexicon.look_up(words.distinct)
        fallback_ids = self._vocabulary.encode_words(words.distinct.filter(~in_lexicon))
        indices = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        ids = words.concatenate(
            pa.concat_arrays([lexicon_ids, fallback_ids]).take(indices)
        )
        return pack_ids(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _decode(self, packed_ids: pa.Array) -> pa.StringArray:
        data, offsets = flatten_binary_array(packed_ids)
        ids = data.view(ID_TYPE)
        id_to_bytes = self._vocabulary.spellings
        text_bytes, token_offsets = flatten_binary_array(
            id_to_bytes.take(pa.array(ids, mask=ids >= len(id_to_bytes)))
        )
        texts = build_binary_array(
            text_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _count_words(
    splitter: WordSplitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = splitter.split(batch["text"][row_slice])
            yield pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.codes)}
            )


def _most_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Array:
    """Return the top ``max_words`` words by frequency.

    Filtering by the cutoff frequency first avoids collecting a full top-k from every partition.
    """
    histogram = (
        word_counts.groupBy("uses")
        .count()
        .orderBy(desc("uses"))
        .limit(max_words)
        .toArrow()
    )
    cutoff_idx = int(
        np.searchsorted(np.cumsum(histogram["count"].to_numpy()), max_words)
    )
    min_frequency = (
        histogram["uses"][cutoff_idx].as_py() if cutoff_idx < len(histogram) else 0
    )
    frequent_words = word_counts.filter(col("uses") >= min_frequency).orderBy(
        desc("uses"), "word"
    )
    return frequent_words.limit(max_words).toArrow()["word"].combine_chunks()


def _map_slices(
    df: DataFrame, func: Callable[[pa.Array], list[pa.Array]], output_schema: str
) -> DataFrame:
    """Map ``func`` over slices of the second column, returning doc_id plus ``output_schema``."""
    column_names = ["doc_id", *(field.split()[0] for field in output_schema.split(","))]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, values in (batch.columns for batch in batches):
            for row_slice in iter_slices(values):
                yield pa.record_batch(
                    [doc_ids[row_slice], *func(values[row_slice])], column_names
                )

    return df.mapInArrow(apply, f"doc_id {df.dtypes[0][1]}, {output_schema}")
