"""Token counts with a two-tier lookup of pre-token lengths.

A pre-token is a word together with the white space before it; the tokenizer
never joins bytes across such a border, so the tokens of a text are the sum
over its pre-tokens.  The lengths of the most frequent ones are a small table
that every task gets.  A worker encodes the others once and keeps their lengths
in its cache.  No pre-token is shuffled: the frequent ones are found from the
few that each task reports.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.common import read_table, text_slices

# The characters with Unicode's White_Space property, which the tokenizer's split pattern calls \\s.
BLANK = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKENS = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
FREQUENT = 1 << 14  # a frequent pre-token is at least one in so many, hence no more of them exist
CACHED_WORDS, CACHED_LENGTH = 1_500_000, 60  # pre-tokens a worker keeps, and the longest of them


def frequent_pre_tokens(docs: DataFrame) -> list[str]:
    """Pre-tokens that make up at least one in ``FREQUENT`` of all.  A task
    reports only those that reach this share among its own.  Very long ones are
    left to the workers, so that the table stays small in bytes too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for texts in text_slices(batch["text"]):
                seen.update(chain.from_iterable(map(PRE_TOKENS.findall, texts)))
            if len(seen) > 500_000:  # forget what is far too rare so far
                total = max(total, seen.total())
                seen = Counter({w: n for w, n in seen.items() if n * FREQUENT * 4 > total})
        least = max(total, seen.total()) / FREQUENT
        found = {w: n for w, n in seen.items() if n >= least and len(w) <= CACHED_LENGTH}
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]


class TokenCounter:
    """Counts tokens as the tokenizers library does."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        split = described["pre_tokenizer"] or {}
        if described["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("the tokenizer must be byte-level, split by its pattern and change no text before")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in described["added_tokens"]) or r"(?!)")
        self.cache: dict[str, int] = {}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str], frequent: dict[str, int]) -> list[int]:
        """Tokens of each text.  A text that contains the string of a special
        token goes to the library as a whole, which decides what it means."""
        words = [[] if self.special.search(t) else PRE_TOKENS.findall(t) for t in texts]
        if len(self.cache) > CACHED_WORDS or not self.cache:
            self.cache = dict(frequent)
        new = list(set(chain.from_iterable(words)).difference(self.cache))
        self.cache.update(zip(new, self.lengths(new), strict=True))
        counts = [sum(map(self.cache.__getitem__, w)) for w in words]
        whole = [i for i, w in enumerate(words) if not w and texts[i]]
        for i, length in zip(whole, self.lengths([texts[i] for i in whole]), strict=True):
            counts[i] = length
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.cache[word]
        return counts


@lru_cache(maxsize=1)
def counter(tokenizer_file: str) -> TokenCounter:
    """The worker's counter; its cache serves all tasks that the worker runs."""
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (of the text in UTF-8) and
    ``n_tokens``, as the tokenizers library counts them without added tokens.

    NULL counts as empty, which has no tokens.  Whole texts are counted; a very
    long one is held in its worker alone.  Repeated rows give repeated results,
    and other columns are not read.
    """
    words = frequent_pre_tokens(docs)
    table = dict(zip(words, TokenCounter(tokenizer_file).lengths(words), strict=True))
    frequent = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer_file)
        for batch in batches:
            counts: list[int] = []
            for texts in text_slices(batch["text"]):
                counts += tokens.count(texts, frequent.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", size, "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
