"""BPE token counting for sizing a corpus and flagging overlong documents, without materializing tokens."""

import json
import re
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moneytrail.llm.corpus import text_or_empty
from moneytrail.llm.workers import (
    WordCache,
    apply_text_udf,
    broadcast_vocabulary,
    resolve_vocabulary_path,
)

# Characters with the Unicode White_Space property.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Tokens never span a word and its trailing whitespace, so it is safe to split text at that boundary.
_WORD_WITH_LEADING_SPACE = re.compile(
    f"[{_WHITESPACE}]*[^{_WHITESPACE}]+|[{_WHITESPACE}]+"
)
# The same split applies after SentencePiece normalization, which replaces spaces with this marker.
_METASPACE = "▁"
_METASPACE_WORD = re.compile(f"{_METASPACE}*[^{_METASPACE}]+|{_METASPACE}+")


def count_tokens(
    docs: DataFrame, vocabulary: str = "word_bpe_49k.json", limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) columns.

    ``vocabulary`` is a byte-level BPE ``.json`` file from the ``tokenizers`` library, or a SentencePiece BPE
    ``.model`` with byte fallback. Counts match the library's ``encode`` without added special tokens, so a
    special token inside the text counts as one token for ``tokenizers`` and as plain text for SentencePiece.
    Null or empty text has zero tokens, and invalid bytes count as U+FFFD. Rows are counted independently,
    with no shuffle.
    """
    counter_cls = (
        _SentencePieceCounter if vocabulary.endswith(".model") else _ByteBpeCounter
    )
    # Also load on the driver to reject an unsupported vocabulary before any task runs.
    counter_cls(resolve_vocabulary_path(vocabulary).read_bytes())
    get_counter = broadcast_vocabulary(docs.sparkSession, vocabulary, counter_cls)
    counts = {
        "n_bytes": F.octet_length(text_or_empty()).cast("long"),
        "n_tokens": apply_text_udf(
            lambda raw: get_counter().count(raw.decode(errors="replace")),
            "long",
            text_or_empty(),
        ),
    }
    return docs.withColumns(counts).withColumn("over_limit", F.col("n_tokens") > limit)


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], float]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair first (the leftmost on ties).

    Uses a linked list of symbols and a heap of candidate pairs, so a word of n symbols takes O(n log n)
    time. Stale heap entries, whose symbols have changed since they were pushed, are skipped when popped.
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The trailing empty string is a sentinel for both ends of the list and never merges.
    symbols = [*symbols, ""]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(symbols) - 1))
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        merge_count += 1
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return merge_count


class _ByteBpeCounter:
    """Per-worker token counter for byte-level BPE, using the vocabulary's own normalizer and pre-tokenizer."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        _validate_byte_level_bpe(spec)
        model = spec["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        tokenizer = Tokenizer.from_str(
            json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._by_word = WordCache(self._count_word)
        self._by_piece = WordCache(self._count_piece, max_words=690_000)

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        n_regular = sum(
            sum(map(self._by_word.__getitem__, _WORD_WITH_LEADING_SPACE.findall(part)))
            for part in parts
        )
        return n_regular + len(parts) - 1

    def _count_word(self, word: str) -> int:
        return sum(
            [self._by_piece[piece] for piece, _ in self._split(self._normalize(word))]
        )

    def _count_piece(self, piece: str) -> int:
        return len(piece) - count_merges(
            [*piece[:-1], piece[-1] + self._word_end], self._ranks
        )


class _SentencePieceCounter:
    """Per-worker token counter for a SentencePiece model.

    Two symbols merge if their concatenation is a vocabulary piece, highest score first.
    Out-of-vocabulary characters never merge and count as one token per byte.
    """

    def __init__(self, content: bytes):
        model = SentencePieceProcessor(model_proto=content)
        reserved_checks = model.is_byte, model.is_control, model.is_unknown
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        ranks = {model.id_to_piece(i): -model.get_score(i) for i in regular_ids}
        self._characters = {piece for piece in ranks if len(piece) == 1}
        self._ranks = {
            (piece[:n], piece[n:]): rank
            for piece, rank in ranks.items()
            for n in range(1, len(piece))
        }
        self._normalize = model.normalize
        self._by_word = WordCache(self._count_word)
        if not all(
            rank.is_integer() and self._is_plain_merge(piece, model)
            for piece, rank in ranks.items()
        ):
            raise ValueError(
                "only BPE models whose pieces are all merged within a word can be counted"
            )
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("only models with byte fallback can be counted")

    def count(self, text: str) -> int:
        return sum(
            map(
                self._by_word.__getitem__,
                _METASPACE_WORD.findall(self._normalize(text)),
            )
        )

    def _count_word(self, word: str) -> int:
        symbol_count = sum(
            1 if character in self._characters else len(character.encode())
            for character in word
        )
        return symbol_count - count_merges(list(word), self._ranks)

    def _is_plain_merge(self, piece: str, model: SentencePieceProcessor) -> bool:
        is_single_word = _METASPACE_WORD.fullmatch(piece) is not None
        return (
            is_single_word
            and self._characters.issuperset(piece)
            and self.count(piece) == len(model.encode(piece))
        )


def _validate_byte_level_bpe(spec: dict) -> None:
    """Raise ``ValueError`` if the vocabulary's token count cannot be computed as bytes minus merges."""
    model = spec["model"]
    pretok = spec.get("pre_tokenizer") or {}
    byte_steps = [
        step
        for step in pretok.get("pretokenizers", [pretok])
        if step.get("type") == "ByteLevel"
    ]
    if model.get("type") != "BPE" or not byte_steps:
        raise ValueError("only byte-level BPE vocabularies can be counted")
    unsupported = [
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "add_prefix_space",
    ]
    unsupported += ["lstrip", "rstrip", "single_word"] + ["normalized"] * bool(
        spec.get("normalizer")
    )
    enabled = {
        opt
        for config in (model, *byte_steps, *spec["added_tokens"])
        for opt in unsupported
        if config.get(opt)
    }
    if enabled:
        raise ValueError(
            f"the vocabulary uses unsupported options: {', '.join(sorted(enabled))}"
        )
