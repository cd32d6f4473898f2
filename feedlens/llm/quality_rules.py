"""Quality rules for documents: text statistics and tokeniser fertility.

A public vocabulary was made from ordinary text, so ordinary text splits into
few, varied pieces.  Junk splits into many short ones, into single bytes, or
into the same few pieces over and over.  So does ordinary text in letters for
which the vocabulary has no longer pieces; it is not judged by its tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import Words, scramble, text_batches


class Band(NamedTuple):
    """What a language's ordinary texts keep to; others are rejected."""

    least_chars: float = 1.5  #: characters per token, at least
    most_chars: float = 12.0  #: and at most
    most_bytes: float = 0.3  #: share of tokens that stand for a single byte
    least_evenness: float = 0.68  #: token entropy, as a share of the most that so many tokens can have


#: By language.  Set well outside what labelled good texts show.
BANDS = {
    "en": Band(least_chars=2.08, least_evenness=0.7),
    "de": Band(least_chars=2.09, least_evenness=0.693),
    "es": Band(least_chars=1.79, least_evenness=0.685),
    "fr": Band(least_chars=1.83, least_evenness=0.685),
}
#: By script, for every other language and null.
SCRIPT_BANDS = {"latin": Band(least_chars=1.3), "cyrillic": Band(least_chars=1.3)}
#: First code points of ranges of letters, and their script: "" for those that
#: the vocabulary splits into single letters or bytes, None for what are no letters.
_RANGES = (
    (0x80, None), (0xC0, "latin"), (0x180, ""), (0x2B0, None), (0x300, ""), (0x400, "cyrillic"), (0x460, ""), (0x2000, None), (0x2C00, ""),
    (0x2E00, None), (0x3040, ""), (0xD800, None), (0xF900, ""), (0xFE00, None), (0xFE70, ""), (0xFEFF, None), (0xFF66, ""), (0xFFE0, None),
    (0x10000, ""), (0x1D000, None), (0x1DF00, ""), (0x1EF00, None), (0x20000, ""), (0x40000, None),
)
#: A text with a larger share of letters that the vocabulary does not cover is not judged by its tokens.
MOST_UNCOVERED = 0.05
#: Entropy is compared with that of at most so many equally frequent tokens.
VARIED_TOKENS = 512
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_TOKEN_STATS = ("chars_per_token", "byte_share", "evenness")


def _repeat_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each text's number of words that lie in a three-word window found again in the same text."""
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    total = max(len(hashes) - 2, 0)
    windows = scramble(owner[:total] + np.uint64(1), 4)
    for k in range(3):
        windows = scramble(windows + hashes[k : k + total], k)
    whole = np.flatnonzero(owner[:total] == owner[2:])
    order = whole[np.argsort(windows[whole])]
    same = windows[order[1:]] == windows[order[:-1]]
    again = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    marked = np.zeros(len(hashes) + 1, dtype=np.int64)
    for k in range(3):
        marked[again + k] = 1
    sums = np.r_[0, np.cumsum(marked)]
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def _scripts(words: Words) -> list[str]:
    """The script of each text's letters, "" if the vocabulary covers too few of them."""
    data = np.frombuffer(words.joined, dtype=np.uint8)
    at = np.flatnonzero(words.bytes >= 0xC0)
    first, second, third, fourth = (data[at + k].astype(np.int64) & 0x3F for k in range(4))
    two, three = data[at] < 0xE0, data[at] < 0xF0
    points = np.where(two, (first & 0x1F) << 6 | second, np.where(
        three, (first & 0x0F) << 12 | second << 6 | third, (first & 0x07) << 18 | second << 12 | third << 6 | fourth))
    ranges = np.searchsorted([start for start, _ in _RANGES], points, side="right") - 1
    lower = words.bytes | 0x20
    counts = {}
    for script in ("latin", "cyrillic", ""):
        letters = (lower >= ord("a")) & (lower <= ord("z")) if script == "latin" else np.zeros(len(lower), dtype=bool)
        letters[at] = np.array([name == script for _, name in _RANGES])[ranges]
        counts[script] = words.per_text(letters)
    uncovered = counts[""] > MOST_UNCOVERED * sum(counts.values())
    return np.where(uncovered, "", np.where(counts["cyrillic"] > counts["latin"], "cyrillic", "latin")).tolist()


def _dup_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    return len(lines) - len(set(lines))


def _token_stats(words: Words, hashes: np.ndarray, chars: np.ndarray, vocabulary, is_byte: np.ndarray) -> list[np.ndarray]:
    """Characters per token, share of byte tokens and evenness for each text; every distinct word is split once."""
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
    pieces = vocabulary.encode([words.joined[a:b].decode("utf-8", "replace") for a, b in spans], num_threads=1)
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    flat = np.array([i for p in pieces for i in p], dtype=np.int64)
    offsets = np.cumsum(lengths) - lengths
    sizes = lengths[which]
    at = np.arange(sizes.sum()) + np.repeat(offsets[which] - (np.cumsum(sizes) - sizes), sizes)
    tokens = flat[at]
    owner = np.repeat(np.repeat(np.arange(len(words.counts)), words.counts), sizes)
    n_tokens = np.bincount(owner, minlength=len(words.counts))
    n_bytes = np.bincount(owner, weights=is_byte[tokens], minlength=len(words.counts))
    keys = np.sort(owner * len(is_byte) + tokens)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else keys
    times = np.diff(np.r_[starts, len(keys)])
    surprise = np.bincount(keys[starts] // len(is_byte), weights=times * np.log2(times), minlength=len(words.counts))
    some = np.maximum(n_tokens, 1)
    entropy = np.log2(some) - surprise / some
    return [chars / some, n_bytes / some, entropy / np.log2(np.clip(n_tokens, 2, VARIED_TOKENS))]


def quality_rules(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    vocabulary_file: str | None = None,
    bands: Mapping[str, Band] = BANDS,
    script_bands: Mapping[str, Band] = SCRIPT_BANDS,
) -> DataFrame:
    """Each document's statistics, ``base_failed`` and whether it is ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word windows.  Other documents are kept if their tokens
    are within the band of their language or, if that has none or is null, of
    their script.  Documents in a script that the vocabulary does not cover
    are kept whatever their tokens.  A null text counts as empty, so it fails.
    Repeated rows are judged alike.  Other columns of ``docs`` are ignored, whatever
    their names.  ``vocabulary_file`` is a sentencepiece model with byte
    fallback, by default the one in ``TOKENIZER_DIR``; executors read it too.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
        is_byte = np.array([vocabulary.is_byte(i) for i in range(vocabulary.vocab_size())])
        for batch, texts in text_batches(batches, "text"):
            words = Words(texts)
            hashes = words.hashes()
            chars = words.per_text(words.inside & (words.bytes & 0xC0 != 0x80))
            stats = [words.counts, chars, words.per_text(_SYMBOLS[words.bytes]), [_dup_lines(t) for t in texts],
                     _repeat_words(hashes, words.counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(x, pa.int64()) for x in stats),
                 *(pa.array(x, pa.float64()) for x in _token_stats(words, hashes, chars, vocabulary, is_byte)),
                 pa.array(_scripts(words), pa.string())],
                ["doc", "lang", *_STATS, *_TOKEN_STATS, "script"],
            )

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    schema = ", ".join(
        [f"doc {rows.schema['doc'].dataType.simpleString()}, lang string", *(f"{c} long" for c in _STATS), *(f"{c} double" for c in _TOKEN_STATS), "script string"]
    )
    within = F.lit(True)
    for column, name, band in [*(("script", *b) for b in script_bands.items()), *(("lang", *b) for b in bands.items())]:
        here = (
            F.col("chars_per_token").between(band.least_chars, band.most_chars)
            & (F.col("byte_share") <= band.most_bytes) & (F.col("evenness") >= band.least_evenness)
        )
        within = F.when(F.col(column) == name, here).otherwise(within)
    within = (F.col("script") == "") | within
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return rows.mapInArrow(measure, schema).select(
        F.col("doc").alias(doc_id), *_STATS, failed.alias("base_failed"), (~failed & within).alias("kept"), *_TOKEN_STATS
    )
