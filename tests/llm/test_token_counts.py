import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moneytrail.llm import jobs
from moneytrail.llm.corpus import read_table
from moneytrail.llm.token_counts import count_merges, count_tokens
from moneytrail.llm.workers import WordCache, resolve_vocabulary_path
from tests.llm.corpora import make_documents_df, intact, read_table_rows

TEXT_FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}",
    ],
    *[
        "the",
        "It's",
        "WE'LL",
        "'",
        "!?",
        "1234",
        "²",
        "e\N{COMBINING ACUTE ACCENT}",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "日本語",
        "🙂",
    ],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endoftext",
        "aaaaaaa",
        "</w>",
        "<s>",
        "<0x41>",
        "▁",
    ],
]


def make_reference_counter(vocabulary):
    if vocabulary.endswith(".model"):
        model = SentencePieceProcessor(
            model_file=str(resolve_vocabulary_path(vocabulary))
        )
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_sample_report_matches_reference(spark, sample_dataset):
    count = make_reference_counter("word_bpe_49k.json")
    sizes = {
        row["doc_id"]: (len(row["text"].encode()), count(row["text"]))
        for row in read_table_rows(sample_dataset)
    }
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 2048)
        for doc_id, (n_bytes, n_tokens) in sizes.items()
    ]
    assert sorted(
        map(tuple, jobs.token_counts(spark, sample_dataset).collect())
    ) == sorted(expected)


def test_sample_counts_match_sentencepiece(spark, sample_dataset):
    count = make_reference_counter("piece_bpe_32k.model")
    rows = count_tokens(
        read_table(spark, sample_dataset, "documents"), "piece_bpe_32k.model"
    ).collect()
    assert (
        rows and [row.doc_id for row in rows if row.n_tokens != count(row.text)] == []
    )


@pytest.mark.parametrize(
    "vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_reference(spark, vocabulary):
    rng = random.Random(0)
    texts = [None, "", " ", "ab" * 50_000, " " * 100_000, "again", "again"]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(20)) for _ in range(500)
    ]
    rows = intact(
        count_tokens(
            make_documents_df(spark, [(None, text) for text in texts]), vocabulary
        )
    )
    count = make_reference_counter(vocabulary)
    assert len(rows) == len(texts)
    assert [row.text for row in rows if row.n_tokens != count(row.text)] == []


def test_handles_invalid_utf8_and_overwrites_existing_column(spark):
    docs = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text"),
        F.lit("old").alias("n_tokens"),
    )
    row = (
        count_tokens(docs, limit=1).select("n_bytes", "n_tokens", "over_limit").first()
    )
    assert tuple(row) == (
        2,
        make_reference_counter("word_bpe_49k.json")("a\N{REPLACEMENT CHARACTER}"),
        True,
    )


def test_handles_empty_input(spark):
    assert count_tokens(make_documents_df(spark, [])).collect() == []


@given(
    st.text("ab", max_size=12),
    st.permutations([("a", "a"), ("a", "b"), ("b", "a"), ("aa", "b"), ("ab", "ab")]),
)
def test_heap_merge_count_matches_naive_bpe(word, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        _, left = min(candidates)
        symbols[left : left + 2] = [symbols[left] + symbols[left + 1]]
    assert len(word) - count_merges(list(word), ranks) == len(symbols)


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    spec = json.loads(resolve_vocabulary_path("byte_bpe_50k.json").read_bytes())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="add_prefix_space"):
        count_tokens(make_documents_df(spark, []), str(tmp_path / "other.json"))


def test_rejects_model_with_piece_spanning_word_boundary(spark, tmp_path):
    # Patch in a synthetic piece that spans a word boundary.
    model_bytes = resolve_vocabulary_path("piece_bpe_32k.model").read_bytes()
    (tmp_path / "other.model").write_bytes(
        model_bytes.replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="within a word"):
        count_tokens(make_documents_df(spark, []), str(tmp_path / "other.model"))


def test_word_cache_respects_size_limits():
    cache = WordCache(len, max_words=10, max_length=4)
    assert [cache[str(n)] for n in range(100)] == [len(str(n)) for n in range(100)]
    assert cache["too long"] == 8 and "too long" not in cache and len(cache) <= 10
