"""Removal of lines that a corpus repeats, word for word or within a few edits.

Equal lines are found exactly.  Of equal lines the first stays, in the order of
the documents' hashes.  A line goes wherever it stands if it is similar to a more
frequent one, or to one as frequent with a smaller hash.  Blank lines are left alone.

Lines of five or more words are similar if at most ``1 + words // 20`` words are
inserted, removed or replaced, lines of up to five words if at most a tenth of
their characters are (lines of five words by either).  The shorter line of a pair
sets the number of edits.

Similar lines are found by keys that they share, each the hash of a run of words or
characters that the edits leave unchanged:

* ``edits`` edits leave one of the ``edits + 1`` even segments of a line whole, shifted by
  no more than the edits allow.  Lines of few words are indexed by their segments and
  probe with their own substrings at those places, for each length of the other line.
* One edit leaves one half of a line whole, at the start or end of the other line.  So
  lines of fewer than 20 words have the hashes of their halves as keys.
* In longer lines the segments are long.  From every run of words as long as the
  shortest of them, a line chooses the five words with the smallest hash.  Similar
  lines share a whole segment, so they choose the same words from it.

Nearly all keys belong to one line only and are dropped first.  Pairs whose lengths or
words (or characters) differ too much in parity are dropped inside the join, the others
are verified by banded bit-parallel edit distance.  Lines of segments that many lines share
are told apart by the parity of their words in more bits, so that lines copied from one
text, each with too many edits of its own, aren't verified pair by pair.

Defined cases: a null text stays null; rows with equal id and text lose the same
lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import saved, small_side
from pricewise.llm.words import Words, mixed, range_hashes, small_batches

FEW_WORDS = 5
MANY_WORDS = 20
GRAM = 5
LONG = 5_000
CROWD = 16
SKETCH = 8
SEGMENT_BASE = 0xA0761D6478BD642F
GRAM_BASE = 0xE7037ED1A0B428DB
Layout = tuple[np.ndarray, np.ndarray, np.ndarray]
Keys = tuple[np.ndarray, np.ndarray, np.ndarray]  # numbers of lines, hashes, and whether these index the line


def allowed_edits(length: int, by_words: bool) -> int:
    """How many edits a line of ``length`` words or characters may be from a similar one."""
    return 1 + length // 20 if by_words else length // 10


def within(a: Sequence, b: Sequence, distance: int) -> bool:
    """Whether ``b`` is at most ``distance`` edits from ``a``.

    Only the ``2 * distance + 1`` cells around the diagonal of the table of edit
    distances are kept, as bits that say where a cell is one more or one less than
    the cell above it.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > distance:
        return False
    if len(a) <= distance or a == b:
        return True
    width = 2 * distance + 1
    full, last = (1 << width) - 1, 1 << width - 1
    seen = {}  # per symbol of a: its places in the band, and the column they were noted at
    for i in range(distance):
        seen[a[i]] = (seen.get(a[i], (0, 0))[0] | 1 << i + distance + 1, 0)
    more, less, score = full >> distance << distance, 0, distance
    corner = len(a) - distance
    most = 2 * distance + len(b) - len(a)
    for j, symbol in enumerate(b, 1):
        if j <= corner:
            places, at = seen.get(a[j + distance - 1], (0, j))
            seen[a[j + distance - 1]] = (places >> j - at | last, j)
        places, at = seen.get(symbol, (0, j))
        equal = places >> j - at
        free = ((equal & more) + more ^ more | equal | less) & full
        right_more, right_less = less | full ^ (free | more), free & more
        if j <= corner:
            score += not free & last
            if score > most:
                return False
        else:
            row = last >> j - corner
            score += bool(right_more & row) - bool(right_less & row)
        more, less = right_less | full ^ (free >> 1 | right_more), free >> 1 & right_more
    return score <= distance


def similar(a: str, b: str) -> bool:
    """Whether two lines are within the edits that their lengths allow."""
    a_words, b_words = a.encode("utf-8", "replace").split(), b.encode("utf-8", "replace").split()
    fewest = min(len(a_words), len(b_words))
    return (fewest >= FEW_WORDS and within(a_words, b_words, allowed_edits(fewest, True))
            or max(len(a_words), len(b_words)) <= FEW_WORDS
            and within(a, b, allowed_edits(min(len(a), len(b)), False)))


def _seed(length: int, edits: int) -> int:
    """Tells the short, common segments of lines of different lengths apart."""
    return length if edits <= 2 else 0


@lru_cache(4096)
def segments(length: int) -> Layout:
    """Starts, ends and seeds of the even segments of characters by which a line of few words is indexed."""
    edits = allowed_edits(length, False)
    cuts = length * np.arange(edits + 2) // (edits + 1)
    return cuts[:-1], cuts[1:], np.full(edits + 1, _seed(length, edits))


def _probes(length: int) -> Layout:
    """Starts, ends and seeds of the substrings to look up for lines that are as long or shorter.

    Lines longer than ``LONG`` look up every place, as nearly all are needed.
    """
    shortest = length
    while shortest > 1 and shortest - 1 + allowed_edits(shortest - 1, False) >= length:
        shortest -= 1
    if length > LONG:
        sizes = {other // (allowed_edits(other, False) + 1) + more for other in range(shortest, length + 1) for more in (0, 1)}
        found = [(0, size, np.arange(length - size + 1)) for size in sizes]
    else:
        changes: dict[tuple[int, int], np.ndarray] = {}
        for other in range(shortest, length + 1):
            starts, ends, seeds = segments(other)
            i, shift = np.arange(len(starts)), length - other
            after, sizes = len(starts) - 1 - i, ends - starts
            low = np.maximum(starts + np.maximum(-i, shift - after), 0)
            high = np.minimum(starts + np.minimum(i, shift + after), length - sizes)
            for size in np.unique(sizes):
                some = (sizes == size) & (low <= high)
                change = changes.setdefault((int(seeds[0]), int(size)), np.zeros(length + 2, np.int64))
                np.add.at(change, low[some], 1)
                np.add.at(change, high[some] + 1, -1)
        found = [(seed, size, np.flatnonzero(np.cumsum(change) > 0)) for (seed, size), change in changes.items()]
    return (np.concatenate([starts for *_, starts in found]), np.concatenate([starts + size for _, size, starts in found]),
            np.concatenate([np.full(len(starts), seed) for seed, _, starts in found]))


@lru_cache(4096)
def probes(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``_probes``, and which of them are segments by which the line is indexed itself."""
    starts, ends, seeds = _probes(length)
    first, last, seed = segments(length)
    return starts, ends, seeds, np.isin(starts * (length + 1) + ends, first * (length + 1) + last) & (seeds == seed[0])


def _character_keys(letters: np.ndarray, bounds: np.ndarray) -> Iterator[Keys]:
    """Keys of lines of few words, given the hashes of all their characters."""
    parts: list[tuple[np.ndarray, ...]] = []
    held = 0
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        starts, ends, seeds, indexed = probes(end - start)
        parts.append((starts + start, ends + start, seeds, indexed, np.full(len(starts), i)))
        held += len(starts)
        if held > 500_000 or i == len(bounds) - 2:
            starts, ends, seeds, indexed, which = map(np.concatenate, zip(*parts))
            yield which, mixed(range_hashes(letters, starts, ends, SEGMENT_BASE) + seeds.astype(np.uint64)), indexed
            parts, held = [], 0


def _half_keys(words: Words) -> Iterator[Keys]:
    """Keys of lines that may be one edit from a line of fewer than 20 words that is as long or one word shorter."""
    counts = np.diff(words.bounds)
    for shorter in (0, 1):
        other = counts - shorter
        which = np.flatnonzero((other >= FEW_WORDS) & (other < MANY_WORDS))
        other, starts, ends = other[which], words.bounds[which], words.bounds[which + 1]
        for side, (start, end) in enumerate([(starts, starts + other // 2), (ends - (other - other // 2), ends)]):
            seeds = (2 * other + side).astype(np.uint64)
            yield which, mixed(range_hashes(words.hashes, start, end, SEGMENT_BASE) + seeds), np.full(len(which), shorter == 0)


def _shortest_segment(counts: np.ndarray) -> np.ndarray:
    """The fewest words in a segment of any line that is similar to one of ``counts`` words and no longer."""
    size = lambda count: count // (allowed_edits(count, True) + 1)
    shortest = np.maximum(MANY_WORDS, (counts - 1) * 20 // 21)
    more_edits = -(-shortest // 20) * 20  # segments get longer up to here, and start shorter again
    return np.minimum(size(shortest), size(np.where(more_edits <= counts, more_edits, shortest)))


def _gram_keys(words: Words) -> Keys:
    """Keys of lines of 20 or more words: the grams with the smallest hash in each run as long as a segment."""
    counts = np.diff(words.bounds)
    starts = np.arange(max(0, len(words.hashes) - GRAM + 1))
    grams = range_hashes(words.hashes, starts, starts + GRAM, GRAM_BASE)
    sizes = np.where(counts >= MANY_WORDS, _shortest_segment(counts) - GRAM + 1, 0)
    last = np.repeat(words.bounds[1:] - GRAM + 1 - sizes, counts)[:len(starts)]
    sizes = np.where(starts <= last, np.repeat(sizes, counts)[:len(starts)], 0)
    place = np.uint64((1 << 31) - 1)
    least = grams & ~place | starts.astype(np.uint64)  # of equal grams the first is chosen
    chosen = np.zeros(len(starts), bool)
    span = 1
    while (sizes >= span).any():
        here = np.flatnonzero((sizes >= span) & (sizes < 2 * span))
        chosen[(np.minimum(least[here], least[here + sizes[here] - span]) & place).astype(np.int64)] = True
        least = np.concatenate([np.minimum(least[:-span], least[span:]), least[-span:]])
        span *= 2
    found = np.flatnonzero(chosen)
    order = found[np.lexsort((grams[found], words.texts[found]))]
    which, hashes = words.texts[order], grams[order]
    fresh = np.append(True, (which[1:] != which[:-1]) | (hashes[1:] != hashes[:-1]))[:len(which)]
    return which[fresh], hashes[fresh], np.full(int(fresh.sum()), True)


def _rows(lines: list[int], units: np.ndarray, bounds: np.ndarray, by_words: bool, keys: Iterable[Keys]) -> Iterator[pa.RecordBatch]:
    """The ``keys`` of some lines, with what tells most pairs of lines apart: their lengths, edits and the parity of their units."""
    parity = np.append(np.uint64(0), np.bitwise_xor.accumulate(np.uint64(1) << (units >> np.uint64(58))))
    bits = (parity[bounds[1:]] ^ parity[bounds[:-1]]).view(np.int64)
    names, length = np.array(lines, np.uint64).view(np.int64), np.diff(bounds)
    edits = allowed_edits(length, by_words).astype(np.int32)
    for which, hashes, indexed in keys:
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(names[which]), pa.array(bits[which]),
             pa.array(length[which].astype(np.int32)), pa.array(edits[which]), pa.array(indexed)],
            names=["segment", "line", "bits", "length", "edits", "indexed"])


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the different lines of some texts; a line that comes again much later may be given again."""
    seen: set[int] = set()
    for batch in small_batches(batches):
        fresh: dict[int, str] = {}
        for text in batch["text"].to_pylist():
            for line in (text or "").split("\n"):
                key = xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42)
                if key not in seen:
                    seen.add(key)
                    fresh[key] = line
        if len(seen) > 1_000_000:
            seen.clear()
        words = Words(list(fresh.values()))
        yield from _rows(list(fresh), words.hashes, words.bounds, True, chain(_half_keys(words), [_gram_keys(words)]))
        short = [(key, line) for (key, line), n in zip(fresh.items(), np.diff(words.bounds))
                 if 0 < n <= FEW_WORDS and allowed_edits(len(line), False)]
        letters = np.frombuffer("".join(line for _, line in short).encode("utf-32-le", "replace"), np.uint32)
        letters = mixed(letters.astype(np.uint64) + np.uint64(1))
        bounds = np.concatenate([[0], np.cumsum([len(line) for _, line in short])]).astype(np.int64)
        yield from _rows([key for key, _ in short], letters, bounds, False, _character_keys(letters, bounds))


def _sketch(units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per line the parity of its units in ``64 * SKETCH`` bits; the first, second and later uses of a unit count apart.

    An edit takes one unit away and adds one, so it changes at most two bits.
    """
    which = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = mixed(units + which * np.uint64(SEGMENT_BASE))
    order, places = np.argsort(keys), np.arange(len(units))
    fresh = np.append(True, keys[order[1:]] != keys[order[:-1]])[:len(units)]
    uses = np.empty(len(units), np.uint64)
    uses[order] = places - np.maximum.accumulate(np.where(fresh, places, 0))
    hashes = mixed(units + uses * np.uint64(GRAM_BASE))
    bits, part = np.uint64(1) << (hashes >> np.uint64(58)), hashes % np.uint64(SKETCH)
    found = np.empty((len(bounds) - 1, SKETCH), np.uint64)
    for i in range(SKETCH):
        parity = np.append(np.uint64(0), np.bitwise_xor.accumulate(np.where(part == i, bits, np.uint64(0))))
        found[:, i] = parity[bounds[1:]] ^ parity[bounds[:-1]]
    return found.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketches of lines' words or, in lines of few words, characters; lines that are compared by both have none."""
    for batch in small_batches(batches):
        lines = batch["text"].to_pylist()
        words = Words(lines)
        counts = np.diff(words.bounds)
        short = [line if n < FEW_WORDS else "" for line, n in zip(lines, counts)]
        letters = np.frombuffer("".join(short).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        bounds = np.concatenate([[0], np.cumsum([len(line) for line in short])]).astype(np.int64)
        found = np.where((counts < FEW_WORDS)[:, None], _sketch(letters, bounds), _sketch(words.hashes, words.bounds))
        sketches = pa.array([None if n == FEW_WORDS else sketch for n, sketch in zip(counts, found)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["line"], sketches], names=["line", "sketch"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [similar(a.as_py(), b.as_py()) for a, b in zip(batch["a_text"], batch["b_text"])]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _document(documents: DataFrame, id: str, text: str) -> Column:
    return F.xxhash64(documents[id], documents[text])


def _texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line`` and ``text`` of the lines whose hashes are ``wanted``."""
    return (texts.select(F.explode(F.split("text", "\n")).alias("text")).withColumn("line", F.xxhash64("text"))
            .join(small_side(wanted), "line", "left_semi").dropDuplicates(["line"]).select("line", "text"))


def _verified_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the saved ``pairs`` ``a``, ``b`` of hashes of lines that are similar."""
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "lines")
    lines = saved(_texts_of(texts, wanted), "line-texts")
    return (pairs.join(lines.select(F.col("line").alias("a"), F.col("text").alias("a_text")), "a")
            .join(lines.select(F.col("line").alias("b"), F.col("text").alias("b_text")), "b")
            .mapInArrow(_verified, "a long, b long"))


def lines_with_similar(documents: DataFrame, counts: DataFrame, text: str = "text") -> DataFrame:
    """``line``, the hash of every line that is similar to a more frequent one (or as frequent, with a smaller hash).

    ``counts`` says how often (``n``) each ``line`` occurs.  Every line is first
    compared with the most frequent line of each segment that they share.  This
    settles nearly all lines of a large group of similar ones; only those left are
    compared with the segment's other lines, by sketches first where these are
    more than ``CROWD``.
    """
    texts = documents.select(F.col(text).alias("text"))
    keys = saved(texts.mapInArrow(_line_keys, "segment long, line long, bits long, length int, edits int, indexed boolean"), "line-keys")
    common = saved(keys.groupBy("segment").agg(F.min("line").alias("first"), F.max("line").alias("last"))
                   .where("first <> last").select("segment"), "common-segments")
    often = saved(counts.where("n > 1").select("line", "n"), "frequent-lines")
    own = F.struct(F.struct((-F.coalesce("n", F.lit(1))).alias("n"), "line").alias("rank"), "bits", "length", "edits")
    shared = saved(keys.join(small_side(common), "segment", "left_semi").join(small_side(often), "line", "left")
                   .select("segment", "line", own.alias("own"), "indexed").distinct(), "shared-keys")
    fewest = lambda a, b: F.least(f"{a}.edits", f"{b}.edits")
    near = lambda a, b: ((F.abs(F.col(f"{a}.length") - F.col(f"{b}.length")) <= fewest(a, b))
                         & (F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits"))) <= 2 * fewest(a, b)))
    leaders = (shared.groupBy("segment").agg(F.min(F.when(F.col("indexed"), F.col("own"))).alias("leader"), F.count(F.lit(1)).alias("size"))
               .where("leader IS NOT NULL AND size > 1"))
    found = saved(shared.join(leaders, "segment"), "line-matches")
    with_leader = saved(found.where((F.col("own.rank") != F.col("leader.rank")) & near("own", "leader")).select(
        F.least("own.rank", "leader.rank")["line"].alias("a"), F.greatest("own.rank", "leader.rank")["line"].alias("b")).distinct(), "line-pairs")
    settled = saved(_verified_pairs(texts, with_leader).select(F.col("b").alias("line")).distinct(), "similar-lines")
    unsettled = found.where("size > 2 AND own.rank > leader.rank").join(small_side(settled), "line", "left_anti")
    crowded = saved(unsettled.where(F.col("size") > CROWD).groupBy("segment").agg(F.max("own.rank").alias("last")), "crowded-segments")
    rivals = saved(found.join(small_side(crowded), "segment").where("own.rank <= last").drop("last"), "rivals")
    sketches = saved(_texts_of(texts, saved(rivals.select("line").distinct(), "lines"))
                     .mapInArrow(_sketches, "line long, sketch array<long>"), "line-sketches")
    keys = saved(found.where(F.col("size").between(3, CROWD)).withColumn("sketch", F.lit(None).cast("array<long>"))
                 .unionByName(rivals.join(sketches, "line")), "open-keys")
    later = (keys.where("own.rank > leader.rank").join(small_side(settled), "line", "left_anti")
             .select("segment", F.col("own").alias("later"), "indexed", "leader", F.col("sketch").alias("later_sketch")))
    own = keys.select("segment", "own", F.col("indexed").alias("own_indexed"), "sketch")
    changed = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("later_sketch")[i])) for i in range(SKETCH)), F.lit(0))
    others = later.join(own, "segment").where(
        (F.col("indexed") | F.col("own_indexed")) & (F.col("own.rank") < F.col("later.rank")) & (F.col("own.rank") != F.col("leader.rank"))
        & near("own", "later") & F.coalesce(changed <= 2 * fewest("own", "later"), F.lit(True)))
    more = saved(others.select(F.col("own.rank.line").alias("a"), F.col("later.rank.line").alias("b")).distinct(), "line-pairs")
    return settled.union(_verified_pairs(texts, more).select("b")).distinct()


def repeated_lines(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``document`` (hash of id and text) and ``gone``, the numbers of its lines to remove."""
    places = saved(documents.select(_document(documents, id, text).alias("document"), F.posexplode(F.split(text, "\n")).alias("i", "text"))
                   .where(F.trim("text") != "").select("document", "i", F.xxhash64("text").alias("line")), "line-places")
    first = saved(places.groupBy("line").agg(F.min(F.struct("document", "i")).alias("first"), F.count(F.lit(1)).alias("n")),
                  "first-lines")
    later = lines_with_similar(documents, first, text).withColumn("later", F.lit(True))
    doubtful = saved(first.join(later, "line", "left").where("n > 1 OR later").select("line", "first", "later"), "doubtful")
    return (places.join(small_side(doubtful), "line")
            .where(F.coalesce("later", F.lit(False)) | (F.struct("document", "i") != F.col("first")))
            .groupBy("document").agg(F.collect_set("i").alias("gone")))


def without_repeated_lines(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without repeated lines in ``text``, and one more column ``lines_removed``."""
    gone = repeated_lines(documents, id, text).withColumnsRenamed({"document": "_document", "gone": "_gone"})
    joined = documents.join(gone, _document(documents, id, text) == gone["_document"], "left")
    kept = F.concat_ws("\n", F.filter(F.split(documents[text], "\n"), lambda line, i: ~F.array_contains(gone["_gone"], i)))
    return joined.select(*[F.when(gone["_gone"].isNull(), documents[c]).otherwise(kept).alias(c) if c == text else documents[c]
                           for c in documents.columns],
                         F.coalesce(F.size(gone["_gone"]), F.lit(0)).cast("long").alias("lines_removed"))
