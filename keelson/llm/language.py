"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a text, most frequent first. A
document has the language whose profile ranks the document's own n-grams
least differently: the out-of-place distance sums how many ranks apart each n-gram
stands, and counts one that the language's profile lacks as a whole profile's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longest n-gram, and length of a profile.
LONGEST, PROFILE_SIZE = 3, 300
UNKNOWN = "und"
_CHARS_AT_ONCE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of up to LONGEST characters, as numbers, ascending, with their counts.

    Letters are lower-cased, and each run of other characters counts as one space. N-grams without a letter, or
    with a space inside, are left out. A number holds 21 bits for each character.
    """
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    text = (text or "").lower()
    start = 0
    while start < len(text):
        # A part ends after a character that is no letter, so no n-gram is cut.
        end = start + _CHARS_AT_ONCE
        while end < len(text) and text[end - 1].isalpha():
            end += 1
        raw, start = text[start:end].encode("utf-32-le", "replace"), end
        chars = np.concatenate(([32], _letters()[np.frombuffer(raw, np.uint32)], [32])).astype(np.int64)
        chars = chars[(chars != 32) | np.concatenate(([True], chars[:-1] != 32))]
        found, code = [chars[chars != 32]], chars
        for n in range(2, LONGEST + 1):
            code = code[:-1] << 21 | chars[n - 1:]
            inside = np.ones(len(code), bool)
            for i in range(1, n - 1):
                inside &= chars[i:i + len(code)] != 32
            found.append(code[inside & (code != 32)])
        own, n_own = np.unique(np.concatenate(found), return_counts=True)
        both, at = np.unique(np.concatenate((keys, own)), return_inverse=True)
        keys, counts = both, np.bincount(at, np.concatenate((counts, n_own)), len(both)).astype(np.int64)
    return keys, counts


def profile(keys: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; equally frequent ones by number."""
    return keys[np.lexsort((keys, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """A profile for each ``lang`` of ``docs`` (text, lang), over all its texts. Rows with a null are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column("text"), np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                parts = [ngrams(texts[i].as_py()) for i in np.flatnonzero(langs == lang).tolist()]
                keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()), "ngram": keys,
                                                  "n": counts})

    counts = (docs.select("text", "lang").where("text is not null and lang is not null")
              .mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list] = {}
    for lang, _, ngram in sorted(top.select("lang", "rank", "ngram").collect()):
        profiles.setdefault(lang, []).append(ngram)
    return {lang: np.array(x, np.int64) for lang, x in profiles.items()}


class Matcher:
    """Out-of-place distances of texts to the profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.langs, self.size = sorted(profiles), size
        self.known = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        # Ranks by language and n-gram; the last column stands for n-grams of no profile.
        self.ranks = np.full((len(self.langs), len(self.known) + 1), -1)
        for row, lang in zip(self.ranks, self.langs):
            row[np.searchsorted(self.known, profiles[lang])] = np.arange(len(profiles[lang]))

    def match(self, text: str | None) -> tuple[str, float]:
        """The nearest language, ties by name, and 1 minus its distance over the largest possible one."""
        own = profile(*ngrams(text), self.size)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.known, own)
        at[self.known[np.minimum(at, len(self.known) - 1)] != own] = len(self.known)
        ranks = self.ranks[:, at]
        far = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(far))
        return self.langs[best], 1 - float(far[best]) / (self.size * len(own))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for each ``text``.

    A null text or one without a letter has language ``und`` and score 0. Columns of these names are replaced.
    The profiles go to every task: ``size`` numbers for each language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    result = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def match(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(shared.value, size)
        for batch in texts:
            yield pa.array([dict(zip(("lang_pred", "score"), matcher.match(x.as_py()))) for x in batch], result)

    found = F.arrow_udf(match, "struct<lang_pred:string,score:double>").asNondeterministic()
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")))
    return docs.select(kept.alias("doc"), found("text").alias("found")).select("doc.*", "found.*")
