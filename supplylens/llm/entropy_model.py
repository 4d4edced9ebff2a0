"""Log probabilities of texts under a hashed maximum-entropy model with a class-factored softmax.

The probability of a token is that of its class, given the tokens before it, times that of the token within its class,
given the previous token. Classes are word endings, so they tell languages and inflections apart.

The class comes from a softmax over hashed features: the previous token, the one or two before it with a gap (skips), and
the last two together. Its table has one size. The weights are trained in rounds. In each round every task runs gradient
steps over its part of a share of the training documents, starting from the common weights, and the results are averaged
by their numbers of tokens.

Within a class there is a feature for every pair of neighbouring tokens of the training texts, on top of the token's
smoothed share, so these features grow with the corpus. They and the token counts are kept in shards and fetched for each
chunk of documents through `exchange`. The features of one context and class only depend on each other, so the shard that
has them fits them by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from supplylens.llm.exchange import Answers, ask, chunked, conclude, shard_count

CLASSES = 32
FEATURES = 1 << 14
SMOOTHING = 0.1
_END = np.uint64(0x5851F42D4C957F2D)  # the key of the token that ends every text
_STEP = 8192  # tokens in one gradient step
_SLICES = 16  # parts in which weights are added up
DISCOUNT = 0.75  # what the prior on a pair's weight takes off its count
_WITHIN = np.uint64((1 << 24) - 1)  # bits of a pair's key that name the token; the others name its context and class
_SHARE_STEPS, _LIFT_STEPS = 1024, 512  # steps for each doubling in which shares and lifts are sent

_SCORES = StructType(
    [StructField(n, LongType()) for n in ("n_tokens", "n_known", "train_tokens")]
    + [StructField(n, DoubleType()) for n in ("base_score", "score")]
)


class _Tokens:
    """All tokens of some texts, each text followed by the end token.

    A word is hashed and classed once, however often it occurs: `words` has the distinct keys in order, `endings` their
    classes, and `own` the place of each token's key among them.
    """

    def __init__(self, texts: pa.Array):
        spaced = pc.binary_join_element_wise(texts.fill_null(""), "", " ")  # the empty word after the last space is the end
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_ltrim_whitespace(spaced)))
        found = split.flatten().dictionary_encode()
        words = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        is_end = pc.binary_length(found.dictionary).to_numpy() == 0
        keys = np.where(is_end, _END, np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        joined = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.int64)
        after = np.flatnonzero(joined == 32)[1:]
        endings = np.where(is_end, 0, 1 + (joined[after - 1] * 41 + joined[after - 2] * 7) % (CLASSES - 1))
        self.words, places = np.unique(keys, return_inverse=True)
        self.endings = np.zeros(len(self.words), np.int64)
        self.endings[places] = endings
        self.own = places[found.indices.to_numpy()]
        self.keys, self.classes = self.words[self.own], self.endings[self.own]
        self.sizes = split.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def features(self, start: int, size: int) -> np.ndarray:
        """For each kind of feature the rows of the weight table that `size` tokens from `start` use, besides row 0 for all."""
        index = np.arange(start, min(start + size, len(self.keys)))
        at = index - self.starts[np.searchsorted(self.starts, index, "right") - 1]
        before = [np.where(at >= k, self.keys[index - k], np.uint64(k)) for k in (1, 2, 3)]
        seeds = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
        mixed = [b * s for b, s in zip([*before, before[0] ^ (before[1] * np.uint64(3))], seeds, strict=True)]
        return np.stack([(m >> np.uint64(40)).astype(np.int64) % (FEATURES - 1) + 1 for m in mixed])

    def pairs(self) -> np.ndarray:
        """A key for each token with the one before it. Pairs of one context and class are neighbours in order."""
        before = np.concatenate([self.keys[:1], self.keys[:-1]])
        before[self.starts] = 1
        context = before * np.uint64(0x9FB21C651E98DF25) ^ (self.classes + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return context & ~_WITHIN | self.keys >> np.uint64(40)


def _pack(keys: np.ndarray, *figures: np.ndarray) -> bytes:
    """Keys in order, as steps from one to the next, and their figures; equal bytes lie together, so they compress well."""
    columns = (np.diff(keys, prepend=np.uint64(0)), *figures)
    return b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)


def _unpack(bodies: list[bytes], *kinds: type) -> tuple[list[int], list[np.ndarray]]:
    """The number of keys in each body, then all keys and figures; `kinds` are the types of the figures."""
    widths = [np.dtype(k).itemsize for k in (np.uint64, *kinds)]
    sizes, columns = [len(b) // sum(widths) for b in bodies], []
    for number, kind in enumerate((np.uint64, *kinds)):
        width, before = widths[number], sum(widths[:number])
        planes = [np.frombuffer(b, np.uint8, width * n, before * n).reshape(width, n) for b, n in zip(bodies, sizes, strict=True)]
        parts = [np.ascontiguousarray(p.T).view(kind).ravel() for p in planes]
        columns.append(np.concatenate(parts if number else [np.cumsum(p, dtype=np.uint64) for p in parts]))
    return sizes, columns


def fit_pairs(contexts: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """By how much each pair's context raises or lowers its token's share within the class, as a base-2 logarithm.

    `contexts` are in order. A pair has a weight of zero or more, with an exponential prior: at the optimum a pair with a
    weight is expected DISCOUNT times less than it was counted, and one without a weight at least that often. Each step
    solves for the sum over the class that makes the weighted pairs so, then finds anew which pairs have a weight.
    """
    starts = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
    sizes = np.diff(np.append(starts, len(contexts)))
    total = lambda x: np.repeat(np.add.reduceat(x, starts), sizes)
    target = np.maximum(counts - DISCOUNT, 0) / np.maximum(total(counts), 1)
    weighted = target > 0
    for _ in range(6):
        rest = np.maximum(1 - total(shares * weighted), 1e-9)
        norm = rest / (1 - total(target * weighted))
        weighted = target * norm > shares
    raised = np.where(weighted, target * norm / shares, 1.0)
    return np.log2(raised / np.maximum(1 + total(shares * (raised - 1)), 1e-9))


def _weigh(bodies: list[bytes]) -> list[bytes]:
    """For each body of pair keys, counts and shares, how much each pair's context raises its token's share."""
    sizes, (keys, counts, shares) = _unpack(bodies, np.uint32, np.uint16)
    if not len(keys):
        return bodies
    order = np.argsort(keys)
    first = np.append(True, np.diff(keys[order]) != 0)
    starts = np.flatnonzero(first)
    counts = np.add.reduceat(counts[order], starts, dtype=np.float64)
    shares = np.exp2(np.minimum.reduceat(shares[order], starts) / -_SHARE_STEPS)
    lifts = np.rint(_LIFT_STEPS * fit_pairs(keys[order][starts] & ~_WITHIN, counts, shares)).astype(np.int16)
    replies = np.empty(len(keys), np.int16)
    replies[order] = lifts[np.cumsum(first) - 1]
    return [r.tobytes() for r in np.split(replies, np.cumsum(sizes)[:-1])]


def _class_odds(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probabilities of all classes for each token."""
    odds = weights.take(rows[0], 0)
    for more in rows[1:]:
        odds += weights.take(more, 0)
    odds += weights[0]
    odds -= np.ascontiguousarray(odds.T).max(0)[:, None]  # much faster than along short rows
    np.exp(odds, out=odds)
    odds /= odds.sum(1, keepdims=True)
    return odds


def _descend(weights: np.ndarray, spread: np.ndarray, tokens: _Tokens, rate: float) -> None:
    """Gradient steps over the tokens in order, with a rate for each feature that falls as its gradients add up."""
    by_class = np.empty((CLASSES, FEATURES), np.float32)
    for start in range(0, len(tokens.keys), _STEP):
        rows, classes = tokens.features(start, _STEP), tokens.classes[start : start + _STEP]
        error = _class_odds(weights, rows)
        error[np.arange(len(classes)), classes] -= 1
        flat = rows.ravel()
        for own, e in zip(by_class, np.ascontiguousarray(error.T), strict=True):
            own[:] = np.bincount(flat, np.tile(e, len(rows)), FEATURES)
        gradient = by_class.T.copy()
        gradient[0] = error.sum(0)
        spread += np.einsum("ij,ij->i", gradient, gradient) / CLASSES
        gradient *= (rate / np.sqrt(spread))[:, None]
        weights -= gradient


def train_classes(docs: DataFrame, rounds: int = 2, rate: float = 0.1) -> np.ndarray:
    """The weight table, FEATURES by CLASSES, learned from every text of `docs` once."""
    spark = docs.sparkSession
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    size = weights.size // _SLICES

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens, part = np.zeros(size), 0, 0
        for batch in parts:
            for part, n, body in zip(*(batch[c].to_pylist() for c in ("part", "tokens", "body")), strict=True):
                total += n * np.frombuffer(body, np.float32).astype(np.float64)
                tokens += n
        mean = (total / max(1, tokens)).astype(np.float32).tobytes()
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([tokens]), pa.array([mean], pa.binary())], ["part", "tokens", "body"])

    for number in range(rounds):
        common = spark.sparkContext.broadcast(weights)

        def descend(batches: Iterator[pa.RecordBatch], common=common) -> Iterator[pa.RecordBatch]:
            own, spread, seen = common.value.copy(), np.full(FEATURES, 1e-3, np.float32), 0
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    tokens = _Tokens(batch["text"][start : start + 256])
                    _descend(own, spread, tokens, rate)
                    seen += len(tokens.keys)
            if seen:
                bodies = [p.tobytes() for p in own.reshape(_SLICES, -1)]
                columns = [pa.array(range(_SLICES), pa.int32()), pa.array([seen] * _SLICES), pa.array(bodies, pa.binary())]
                yield pa.record_batch(columns, ["part", "tokens", "body"])

        share = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select("text")
        means = share.mapInArrow(descend, "part int, tokens long, body binary").groupBy("part").applyInArrow(add, "part int, tokens long, body binary")
        found = {r["part"]: r["body"] for r in means.collect()}
        if found:
            weights = np.frombuffer(b"".join(found[i] for i in range(_SLICES)), np.float32).reshape(FEATURES, CLASSES)
    return weights


def score_texts(docs: DataFrame, learns: Column, rounds: int = 2) -> DataFrame:
    """All columns of `docs`, with the log10 probability of each whole text as `score`.

    Rows where `learns` is true teach the model. Tokens are runs of characters other than ASCII white space, with A-Z
    in lower case, and one end; a null or empty text has the end alone. Further columns: `n_tokens`; `n_known`, those
    that occur in training texts; `train_tokens`, all of those; `base_score`, the log10 probability by smoothed counts
    of single tokens. Repeated rows count each time. Columns of the input with the name of a new one are replaced.
    """
    spark = docs.sparkSession
    shards = shard_count(spark)
    marked = docs.withColumn("_learns", F.coalesce(learns, F.lit(False)))
    weights = spark.sparkContext.broadcast(train_classes(marked.where("_learns"), rounds))
    chunks = chunked(marked)

    def cuts(keys: np.ndarray) -> list[tuple[int, int]]:
        """Where each shard's part of the keys, which are in order, starts and ends."""
        bounds = np.array([(s << 64) // shards for s in range(shards)], np.uint64) & ~_WITHIN
        starts = np.searchsorted(keys, bounds).tolist()
        return list(zip(starts, [*starts[1:], len(keys)], strict=True))

    def learned(documents: pa.StructArray, tokens: _Tokens, own: np.ndarray, size: int) -> np.ndarray:
        teach = np.repeat(documents.field("_learns").to_numpy(zero_copy_only=False), tokens.sizes)
        return np.bincount(own[teach], minlength=size).astype(np.uint32)

    def count(documents: pa.StructArray, _: Answers) -> Iterator[tuple[int, bytes]]:
        tokens = _Tokens(documents.field("text"))
        counts = learned(documents, tokens, tokens.own, len(tokens.words))
        classes = tokens.endings.astype(np.uint8)
        for shard, (low, high) in enumerate(cuts(tokens.words)):
            yield shard, _pack(tokens.words[low:high], counts[low:high], classes[low:high])

    def total(bodies: list[bytes]) -> list[bytes]:
        """For each body the counts of its tokens, after the tokens and distinct tokens of each class in this shard."""
        sizes, (asked, learned, endings) = _unpack(bodies, np.uint32, np.uint8)
        keys, at = np.unique(asked, return_inverse=True)
        counts = np.bincount(at, learned, len(keys)).astype(np.int64)
        classes = np.zeros(len(keys), np.int64)
        classes[at] = endings
        sums = [np.bincount(classes, w, CLASSES).astype(np.int64) for w in (counts, counts > 0)]
        head = np.concatenate(sums).tobytes()
        return [head + counts[own].tobytes() for own in np.split(at, np.cumsum(sizes)[:-1])]

    def shares(tokens: _Tokens, answers: Answers) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Each distinct token's count, smoothed share of all tokens and of its class, and the number of training tokens."""
        replies = [np.frombuffer(answers[1, s], np.int64) for s in range(shards)]
        in_class, kinds = sum(r[: 2 * CLASSES] for r in replies).reshape(2, CLASSES)
        seen = np.concatenate([r[2 * CLASSES :] for r in replies])
        trained = int(in_class.sum())
        base = (seen + SMOOTHING) / (trained + SMOOTHING * (kinds.sum() + 1))
        return seen, base, (seen + SMOOTHING) / (in_class + SMOOTHING * (kinds + 1))[tokens.endings], trained

    def count_pairs(documents: pa.StructArray, answers: Answers) -> Iterator[tuple[int, bytes]]:
        tokens = _Tokens(documents.field("text"))
        keys, own = np.unique(tokens.pairs(), return_inverse=True)
        counts = learned(documents, tokens, own, len(keys))
        within = np.zeros(len(keys), np.uint16)
        within[own] = np.rint(-_SHARE_STEPS * np.log2(shares(tokens, answers)[2])).astype(np.uint16)[tokens.own]
        for shard, (low, high) in enumerate(cuts(keys)):
            yield shard, _pack(keys[low:high], counts[low:high], within[low:high])

    def score(documents: pa.StructArray, answers: Answers) -> list:
        tokens = _Tokens(documents.field("text"))
        seen, base, within, trained = shares(tokens, answers)
        lifts = np.concatenate([np.frombuffer(answers[2, s], np.int16) for s in range(shards)])
        chosen = np.log10(within)[tokens.own]
        chosen += lifts[np.unique(tokens.pairs(), return_inverse=True)[1]] * (np.log10(2) / _LIFT_STEPS)
        for start in range(0, len(chosen), _STEP):
            classes = tokens.classes[start : start + _STEP]
            odds = _class_odds(weights.value, tokens.features(start, _STEP))[np.arange(len(classes)), classes]
            chosen[start : start + _STEP] += np.log10(np.maximum(odds, np.finfo(np.float32).tiny))
        by_text = lambda x: np.add.reduceat(x, tokens.starts)
        known = by_text((seen > 0).astype(np.int64)[tokens.own])
        return [tokens.sizes, known, np.full(len(known), trained), by_text(np.log10(base)[tokens.own]), by_text(chosen)]

    counted = ask(chunks, 1, count, total)
    return conclude(chunks, counted.union(ask(chunks, 2, count_pairs, _weigh, counted)), score, _SCORES).drop("_learns")
