"""Search for personal data by weak supervision.

Spans of the four patterned kinds (email, ip, card, phone) that pass their
checks are always reported.  Looser candidates (addresses written out, national
phone numbers, digit groups of identity numbers) are decided by three labelers:
a strict pattern, a gazetteer of known endings and prefixes, and the words just
before the span.  Expectation-maximisation over all vote patterns of the corpus
estimates how reliable each labeler is, without labels, and a logistic span
classifier is trained on the resulting probabilities.  The corpus enters as a
count per vote pattern, so fitting costs the same for every corpus.

Defined cases: a null text is empty; without candidates nothing is added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import saved
from pricewise.llm.words import small_batches

KINDS = ("email", "ip", "card", "phone")
# Each run of characters is tried once, from its start, so long runs cost no more than others.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
LOOSE = {
    "written_email": re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[\[(]? ?\bat\b ?[\])]? ?[A-Za-z0-9-]+ ?[\[(]? ?\bdot\b ?[\])]? ?[A-Za-z]{2,}\b"),
    "national_phone": re.compile(r"(?<![0-9+])\(?0?[0-9]{3}\)?[ .-][0-9]{3}[ .-]?[0-9]{4}(?![0-9])"),
    "identity_number": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
STRICT = {
    "written_email": re.compile(r".*[\[(] ?at.*[\[(] ?dot.*", re.I),
    "national_phone": re.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"),
    "identity_number": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
}
GAZETTEER = {
    "written_email": re.compile(r".*(com|org|net|edu|gov|de|fr|es|uk|info)", re.I),
    "national_phone": re.compile(r"\(?(201|202|212|213|305|310|312|404|415|512|617|646|702|713|718|800|888|917)\b.*"),
    "identity_number": re.compile(r"(0[0-9]{2}|[1-6][0-9]{2}|7[0-6][0-9]|77[0-2])-.*"),
}
CONTEXT = re.compile(r"e-?mail|contact|write|phone|tel|call|mobile|fax|ssn|social security|identity|tax", re.I)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def patterned(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of the spans that pass their checks, in order."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                      if 10 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, str, int]]:
    """Start, end, kind and votes (one bit per labeler) of the looser spans outside the known ones."""
    found = []
    starts, ends = [a for a, _, _ in known], list(accumulate((b for _, _, b in known), max, initial=0))
    for kind, pattern in LOOSE.items():
        if kind == "written_email" and " dot" not in text and "dot" not in text:
            continue
        for m in pattern.finditer(text):
            if ends[bisect_left(starts, m.end())] <= m.start():
                votes = ((STRICT[kind].fullmatch(m[0]) is not None) + 2 * (GAZETTEER[kind].fullmatch(m[0]) is not None)
                         + 4 * (CONTEXT.search(text, max(0, m.start() - 40), m.start()) is not None))
                found.append((m.start(), m.end(), kind, votes))
    return sorted(found)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    loose = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("votes", pa.int32())]))
    for batch in small_batches(batches, -1):
        base, more = [], []
        for value in batch.column(batch.num_columns - 1):
            text = value.as_py() or ""
            known = patterned(text)
            base.append([{"start": a, "rank": k, "kind": KINDS[k], "end": b} for a, k, b in known])
            more.append([{"start": a, "end": b, "kind": k, "votes": v} for a, b, k, v in candidates(text, known)]
                        if DIGIT.search(text) or "dot" in text else [])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(base, span), pa.array(more, loose)],
                                         names=[*batch.schema.names[:-1], "base", "loose"])


def reliabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability that a span with each vote pattern is real, by expectation-maximisation.

    The labelers are taken as independent given the truth, each with its own
    rates of right and false alarms, which start at 0.8 and 0.2.
    """
    rate, alarm, share = np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.2), 0.5
    for _ in range(steps):
        real = share * np.prod(np.where(votes, rate, 1 - rate), axis=1)
        false = (1 - share) * np.prod(np.where(votes, alarm, 1 - alarm), axis=1)
        chance = real / (real + false)
        for values, weight in ((rate, chance * counts), (alarm, (1 - chance) * counts)):
            values[:] = ((votes * weight[:, None]).sum(axis=0) + 0.8 * (values is rate) + 0.2 * (values is alarm)) / (weight.sum() + 1)
        share = (chance * counts).sum() / counts.sum()
        share = min(max(share, 0.01), 0.99)
    return chance


def span_classifier(patterns: list[tuple[str, int, int]]) -> dict[tuple[str, int], float]:
    """Chance of each (kind, votes), from the corpus counts (kind, votes, spans)."""
    if not patterns:
        return {}
    votes = np.array([[v >> i & 1 for i in range(3)] for _, v, _ in patterns], bool)
    counts = np.array([n for *_, n in patterns], float)
    target = reliabilities(votes, counts)
    inputs = np.column_stack([votes, [[k == kind for kind in LOOSE] for k, *_ in patterns]]).astype(float)
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(3000):
        error = 1 / (1 + np.exp(-(inputs * weights).sum(axis=1))) - target
        weights -= (inputs * (error * share)[:, None]).sum(axis=0) + 1e-4 * weights
    chances = 1 / (1 + np.exp(-(inputs * weights).sum(axis=1)))
    return {(k, v): float(p) for (k, v, _), p in zip(patterns, chances)}


def personal_spans(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, ``base`` (patterned spans) and ``spans`` (all), in order of start."""
    names = [f"kept_{i}" for i in range(len(keep))]
    given = documents.select(*[documents[c].alias(n) for c, n in zip(keep, names)], documents[text].alias("text"))
    schema = ", ".join(f"{n} {given.schema[n].dataType.simpleString()}" for n in names)
    span = "array<struct<start:int,rank:int,kind:string,end:int>>"
    found = saved(given.mapInArrow(
        _search, f"{schema}, base {span}, loose array<struct<start:int,end:int,kind:string,votes:int>>"), "personal")
    counts = found.select(F.explode("loose").alias("s")).groupBy("s.kind", "s.votes").count().collect()  # 24 rows at most
    real = [f"{k}:{v}" for (k, v), p in span_classifier([tuple(r) for r in counts]).items() if p >= 0.5]
    added = F.transform(F.filter("loose", lambda s: F.concat_ws(":", s["kind"], s["votes"]).isin(real)),
                        lambda s: F.struct(s["start"], F.lit(len(KINDS)).alias("rank"), s["kind"], s["end"]))
    return found.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "base",
                        F.array_sort(F.concat("base", added.cast(span))).alias("spans"))
