"""Language identification in two steps: the family, then a language of that family.

Texts become hashed counts of byte runs of one to three. A linear support vector machine is trained for each pair of
families, and for each pair of languages within one family. A text goes to the family that wins most of its pairs, and
then to the language that wins most pairs in there, so closely related languages are told apart by machines that have
seen nothing else. Each machine is trained in a task of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 1 << 12
_BLOCK = 1 << 20
_WORD_SIGN = re.compile(r"[^\W\d_]")

# Families of common languages, by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "indic": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "celtic": "br cy ga gd",
    "malayic": "id jv ms su tl",
}


def family_of(families: Mapping[str, str] = FAMILIES) -> dict[str, str]:
    return {language: name for name, languages in families.items() for language in languages.split()}


def has_letter(text: str) -> bool:
    """Raised and fractional numbers count as word signs, but not as letters."""
    return any(sign[0].isalpha() for sign in _WORD_SIGN.finditer(text))


def text_features(text: str) -> np.ndarray:
    """Square roots of the hashed counts, with length one."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data), _BLOCK):
        key = np.zeros(len(data[start : start + _BLOCK]), np.uint32)
        for size in range(3):
            following = data[start + size : start + size + _BLOCK]
            key = key[: len(following)] * np.uint32(257) + following + np.uint32(1)
            counts += np.bincount((key * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    root = np.sqrt(counts)
    return (root / np.linalg.norm(root)).astype(np.float32)


def train_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, least_change: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by accelerated gradient descent.

    `y` is 1 or -1; both sides weigh the same, whatever their numbers. Stops when no weight moves by more than
    `least_change`.
    """
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    momentum, rate = 1.0, 1 / (2 + penalty)  # rows have length one, so the gradient changes by at most 2 a step
    while True:
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (weight * slack * y) @ x)
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / grown * (new - w)
        moved, w, momentum = np.abs(new - w).max(), new, grown
        if moved < least_change:
            return w.astype(np.float32)


def learn_languages(
    labelled: DataFrame, most_per_language: int = 500, families: Mapping[str, str] = FAMILIES
) -> list[tuple[str, str, str, np.ndarray]]:
    """The machines as (family or '' for the choice between families, first, second, weights).

    Learns from at most `most_per_language` documents of each language, those with the smallest hash of id,
    language and text; repeated rows count once. Needs `doc_id`, `text` and `lang`; rows without a text, a letter or a
    language teach nothing.
    """
    usable = labelled.where("text is not null and lang is not null")
    order = F.xxhash64("doc_id", "lang", "text")
    ranked = usable.select("lang", order.alias("h")).distinct().withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h")))
    last = {r["lang"]: r["h"] for r in ranked.where(F.col("n") <= most_per_language).groupBy("lang").agg(F.max("h").alias("h")).collect()}
    if not last:
        return []
    known = family_of(families)
    family = {language: known.get(language, language) for language in last}
    contests = [("", a, b) for a, b in combinations(sorted(set(family.values())), 2)]
    contests += [(family[a], a, b) for a, b in combinations(sorted(last), 2) if family[a] == family[b]]
    if not contests:
        return [(f, language, language, np.zeros(FEATURES, np.float32)) for language, f in family.items()]

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (number, h, side, text_features(text).tobytes())
                for text, language, h in zip(*(batch[c].to_pylist() for c in ("text", "lang", "h")), strict=True)
                if has_letter(text)
                for number, (within, a, b) in enumerate(contests)
                for side, name in ((1, a), (-1, b))
                if name == (language if within else family[language])
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["contest", "h", "side", "x"])

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("h", "ascending"), ("side", "ascending")])
        x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
        weights = train_machine(x, rows["side"].to_numpy().astype(np.float32))
        return pa.table({"contest": rows["contest"][:1], "w": pa.array([weights.tobytes()], pa.binary())})

    limit = F.create_map(*(F.lit(v) for pair in last.items() for v in pair))[F.col("lang")]
    taught = usable.select("text", "lang", order.alias("h")).where(F.col("h") <= limit).dropDuplicates(["h"])
    machines = taught.mapInArrow(examples, "contest int, h long, side int, x binary").groupBy("contest").applyInArrow(train, "contest int, w binary")
    alone = {f for f in family.values() if list(family.values()).count(f) == 1}
    single = [(f, language, language, np.zeros(FEATURES, np.float32)) for language, f in family.items() if f in alone]
    return [(*contests[r["contest"]], np.frombuffer(r["w"], np.float32)) for r in machines.collect()] + single


def identify_languages(docs: DataFrame, machines: list[tuple[str, str, str, np.ndarray]]) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` of every row, from the whole text alone.

    `score` is between 0 and 1: how clearly the language won its closest pair. A text that is null or has no letter is
    'und' with score 0, and so is every text where nothing was learned.
    """
    known = docs.sparkSession.sparkContext.broadcast(machines)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(known.value)
        for batch in batches:
            found = [judge(t) if t and has_letter(t) else ("und", 0.0) for t in batch["text"].to_pylist()]
            names, scores = zip(*found, strict=True) if found else ([], [])
            yield pa.record_batch(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


class _Judge:
    def __init__(self, machines: list[tuple[str, str, str, np.ndarray]]):
        self.contests: dict[str, list[tuple[str, str, np.ndarray]]] = {}
        for within, a, b, weights in machines:
            self.contests.setdefault(within, []).append((a, b, weights))

    def __call__(self, text: str) -> tuple[str, float]:
        if not self.contests:
            return "und", 0.0
        x = text_features(text)
        family, sure = self._winner(self.contests.get("", []), x) if "" in self.contests else (next(iter(self.contests)), 1.0)
        language, clear = self._winner(self.contests[family], x)
        return language, min(sure, clear)

    @staticmethod
    def _winner(contests: list[tuple[str, str, np.ndarray]], x: np.ndarray) -> tuple[str, float]:
        """The name with most wins, then the largest sum of margins; and the chance that its closest margin suggests."""
        margins: dict[str, list[float]] = {}
        for a, b, weights in contests:
            margin = float(weights @ x)
            margins.setdefault(a, []).append(margin)
            if b != a:
                margins.setdefault(b, []).append(-margin)
        best = max(sorted(margins), key=lambda n: (sum(m > 0 for m in margins[n]), sum(margins[n])))
        alone = len(margins) == 1
        return best, 1.0 if alone else float(1 / (1 + np.exp(-4 * min(margins[best]))))
