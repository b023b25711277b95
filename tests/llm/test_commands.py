"""CLI tests. The documents, email address, chat turns and web page are synthetic."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from pricetide.llm.bpe import ID_TYPE, resolve_tokenizer_path
from pricetide.llm.cli import main
from pricetide.llm.queries import BYTE_TOKENIZER
from pricetide.llm.warc import read_warc
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import replace_words, generate_text

TEXT = generate_text(1, 200)
DOCS = {
    "doc_id": [1, 2, 3, 4],
    "text": [TEXT, TEXT, replace_words(TEXT, 5), "ask ann@example.org"],
}


@pytest.fixture
def save(tmp_path):
    file_ids = count()

    def write_parquet(columns: dict) -> str:
        pq.write_table(
            pa.table(columns), path := f"{tmp_path}/{next(file_ids)}.parquet"
        )
        return path

    return write_parquet


@pytest.fixture
def run(spark, save):
    def run_command(command: str, columns: dict, *options: str):
        main([command, input_path := save(columns), f"{input_path}.out", *options])
        return spark.read.parquet(f"{input_path}.out")

    return run_command


@pytest.mark.parametrize(
    ("command", "kept"),
    [("filter", [1, 2, 3]), ("dedup", [1, 3, 4]), ("near-dedup", [1, 4])],
)
def test_filter_and_dedup_commands_write_retained_documents(run, command, kept):
    assert collect_sorted_rows(run(command, DOCS)) == [
        (n, DOCS["text"][n - 1]) for n in kept
    ]


def test_pseudonymize_changes_only_documents_with_pii(run):
    changed_rows = set(collect_sorted_rows(run("pseudonymize", DOCS))) - set(
        zip(*DOCS.values())
    )
    assert [doc_id for doc_id, _ in changed_rows] == [4]


def test_token_counts_ids_and_packed_sequences_match_tokenizer(run):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    docs = {"doc_id": [7], "text": [TEXT]}
    expected_ids = Tokenizer.from_file(path).encode(TEXT, add_special_tokens=False).ids
    assert run("count-tokens", docs, "--tokenizer", path).first().n_tokens == len(
        expected_ids
    )
    encoded = run("encode", docs, "--tokenizer", path).first()
    assert np.frombuffer(encoded.ids, ID_TYPE).tolist() == expected_ids
    (sequence,) = run("pack", docs, "--tokenizer", path, "--end-id", "9").collect()
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == [*expected_ids, 9]


def test_score_toxicity_includes_unlabelled_documents(run, save):
    labels_path = save({"doc_id": [1], "toxic": [0]})
    scored_df = run(
        "score-toxicity", DOCS, "--labels", labels_path, "--threshold", "0.5"
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (n, 0) for n in DOCS["doc_id"]
    ]


def test_loss_spans_cover_assistant_text(run):
    turns = {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["user", "assistant"],
        "text": ["a", "bc"],
    }
    (chat,) = run("format-chats", turns).collect()
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "bc"
    ]


def test_archive_writes_pages_and_does_not_overwrite_output(spark, save, tmp_path):
    pages_path = save(
        {"page_id": [1], "url": ["https://example.org/"], "html": ["<p>hi</p>"]}
    )
    main(command := ["archive", pages_path, f"{tmp_path}/archives"])
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert collect_sorted_rows(read_warc(spark, command[-1]), "page_id", "payload") == [
        (1, b"<p>hi</p>")
    ]
