"""Each operator on small tables, against plain Python versions.  All texts, credentials and numbers are made up."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pricewise.llm import (cutting_stock, decontamination, fertility, line_dedup, main_text, near_duplicates, packing,
                           personal_data, repeated_passages, secrets, toxicity)
from pricewise.llm.tokens import tokenizer, vocabulary_path

VOCABULARY = vocabulary_path("byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, source string, lang string, text_key string"


def words(seed, count):
    draw = random.Random(seed)
    return [draw.choice("abcdefghij") + draw.choice("klmnopqr") * draw.randint(1, 3) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, a shared passage, a periodic text, null ids and texts, repeated rows, a clashing column name."""
    base, shared = words(1, 120), words(2, 50)
    near = base[:60] + ["changed"] + base[61:]
    texts = [base, base, near, words(3, 90) + shared, shared + words(4, 30), ["so"] * 45, words(5, 20), words(6, 8)]
    rows = [(i, " ".join(t), f"s{i % 3}", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] + [(None, " ".join(shared), None, "en", None), (90, None, "s", "en", "x"),
                                                     (91, "", "s", "en", "x")], SCHEMA).repartition(3)


@pytest.mark.parametrize("group_limit", [200_000, 1])
def test_repeated_passages_match_brute_force(documents, group_limit):
    given = {t or "" for (t,) in documents.select("text").collect()}
    everything = [(r["text"] or "").split() for r in documents.collect()]
    windows = [tuple(w[i:i + 35]) for w in everything for i in range(len(w) - 34)]
    expected = set()
    for text in given:
        w = text.split()
        gone = {i + k for i in range(len(w) - 34) if windows.count(tuple(w[i:i + 35])) > 1 for k in range(35)}
        expected.add((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    cut = repeated_passages.cut_texts(documents, group_limit=group_limit).drop("text_key").collect()
    assert {tuple(r) for r in cut} == expected
    assert len(cut) == len(given)


def test_near_duplicates_form_classes(documents):
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.document_classes(documents).collect()}
    assert found[0] == found[1] == found[2] == (0, 1)
    assert found[3] == (3, 0) and found[90] == found[91] == (90, 0)
    kept = near_duplicates.first_of_each_class(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [0, 3, 4, 5, 6, 7, 90]


def test_exact_pairs_match_sets():
    draw = np.random.default_rng(0)
    sets = [np.unique(draw.choice(40, 30)).astype(np.uint64) for _ in range(30)]
    found = set(zip(*near_duplicates.exact_pairs(sets, sets).tolist()))
    assert found == {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
                     if len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))}


def test_edit_distance_and_lines(spark):
    assert line_dedup.within("kitten", "sitten", 1) and not line_dedup.within("kitten", "sittin", 1)
    assert line_dedup.within("", "ab", 2) and line_dedup.within("abcd", "bcda", 2)
    line = "a line that many pages carry at their end, word for word"
    rows = spark.createDataFrame([(1, "own\n" + line), (2, line + "!"), (3, None), (4, ""), (5, "yet another line that few pages carry near their start")],
                                 "doc_id long, text string")
    cut = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(rows).collect()}
    assert cut[1]["lines_removed"] + cut[2]["lines_removed"] == 1
    assert [cut[i]["lines_removed"] for i in (3, 4, 5)] == [0, 0, 0] and cut[3]["text"] is None


def test_short_lines_are_compared(spark):
    rows = spark.createDataFrame([(1, "Read more\n\nfirst"), (2, "Read more\n\nsecond"), (3, "Share this page with us"),
                                  (4, "Share this page with us!")], "doc_id long, text string")
    cut = {r["doc_id"]: r["lines_removed"] for r in line_dedup.without_repeated_lines(rows).collect()}
    assert cut[1] + cut[2] == 1 and cut[3] + cut[4] == 1


def edits(a, b):
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_banded_edit_distance_matches_full_table():
    draw = random.Random(7)
    for _ in range(4000):
        a = [draw.choice("abc") for _ in range(draw.randint(0, 14))]
        b = [draw.choice("abc") for _ in range(draw.randint(0, 14))]
        most = draw.randint(0, 6)
        assert line_dedup.within(a, b, most) == (edits(a, b) <= most), (a, b, most)


def changed(draw, units, count, fresh):
    """``units`` after ``count`` random insertions, removals and replacements."""
    units = list(units)
    for _ in range(count):
        i = draw.randrange(len(units) + 1)
        units[i:i + draw.choice([0, 1, 1])] = draw.choice([[], [fresh()], [fresh()]])
    return units


def test_similar_lines_match_all_pairs(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7)))
    lines = {"", " ", "x", "a b", "a c"}
    for length in (2, 4, 5, 6, 19, 20, 39, 45, 100, 130):
        for _ in range(4):
            base = [word() for _ in range(length)]
            lines.add(" ".join(base))
            for count in (1, 2, 3, 5, 7, 9):
                lines.add(" ".join(changed(draw, base, count, word)))
                lines.add("".join(changed(draw, " ".join(base), count, lambda: draw.choice("abc "))))
    lines = sorted(lines)
    few = lambda line: len(line.split()) <= 5
    times = {line: draw.choice([1, 1, 1, 2, 3]) for line in lines}
    rows = spark.createDataFrame([(line,) for line in lines for _ in range(times[line])], "text string").repartition(3)
    counts = rows.selectExpr("text", "xxhash64(text) AS line").groupBy("text", "line").count().withColumnRenamed("count", "n")
    names = {r["line"]: r["text"] for r in counts.collect()}
    ranks = {line: (-times[line], key) for key, line in names.items()}
    expected = set()
    for i, a in enumerate(lines):
        for b in lines[:i]:
            fewest = min(len(a.split()), len(b.split()))
            if (fewest >= 5 and edits(a.split(), b.split()) <= 1 + fewest // 20
                    or few(a) and few(b) and a.strip() and b.strip() and edits(a, b) <= min(len(a), len(b)) // 10):
                expected.add(max(a, b, key=ranks.get))
    found = [names[r["line"]] for r in line_dedup.lines_with_similar(rows, counts).collect()]
    assert len(expected) > 100
    assert sorted(found) == sorted(expected)


def test_edits_change_few_bits_of_a_sketch():
    draw = random.Random(3)
    for _ in range(300):
        line = [draw.randrange(20) for _ in range(draw.randint(5, 80))]
        count = draw.randint(0, 6)
        units = [line, changed(draw, line, count, lambda: draw.randrange(20))]
        bounds = np.cumsum([0, *map(len, units)])
        a, b = line_dedup._sketch(np.array(sum(units, []), np.uint64), bounds).view(np.uint64)
        assert np.bitwise_count(a ^ b).sum() <= 2 * count


def test_copies_with_many_edits_are_not_verified_pair_by_pair(spark, monkeypatch):
    draw = random.Random(4)
    base = [f"word{i}" for i in range(300)]
    lines = []
    for i in range(300):
        line = list(base)
        for place in draw.sample(range(300), 14):
            line[place] = f"own{i}at{place}"
        lines.append(" ".join(line))
    pairs = []
    save = line_dedup.saved

    def counted(df, name):
        table = save(df, name)
        if name == "line-pairs":
            pairs.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "saved", counted)
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert line_dedup.without_repeated_lines(rows).where("lines_removed > 0").count() == 0
    assert sum(pairs) < 10 * len(lines)


def test_long_lines_need_few_keys():
    draw = random.Random(5)
    lines = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(length)) for length in range(20, 200)]
    keys = line_dedup._line_keys(iter([pa.RecordBatch.from_pydict({"text": ["\n".join(lines), lines[0]]})]))
    assert sum(batch.num_rows for batch in keys) < sum(len(line.split()) for line in lines) / 4


def test_repeated_words_make_one_key():
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 5000]})
    assert sum(keys.num_rows for keys in line_dedup._line_keys(iter([batch]))) == 1


def test_lines_that_differ_in_one_word(spark):
    rows = spark.createDataFrame([(i, f"Posted in {month} by the editor\nown {i}") for i, month in
                                  enumerate(["January", "May", "September"])], "doc_id long, text string")
    assert sorted(r["lines_removed"] for r in line_dedup.without_repeated_lines(rows).collect()) == [0, 1, 1]


def test_contamination_matches_brute_force(spark):
    item, short = " ".join(words(7, 20)), "Only, Three words"
    texts = [item.upper() + " and more", " ".join(words(8, 300)) + " " + item[:80], "x only three WORDS y", None, "", "clean text"]
    found = decontamination.judged(spark.createDataFrame(list(enumerate(texts)), "id long, text string"),
                                   spark.createDataFrame([(1, item), (2, short), (3, None), (None, "clean")],
                                                         "item_id long, text string"), ["id"]).orderBy("id").collect()
    assert [(r["n_hit"], r["items"], r["contaminated"]) for r in found] == [
        (20, ["1"], True), (found[1]["n_hit"], ["1"], 20 * found[1]["n_hit"] >= found[1]["n_words"]),
        (3, ["2"], True), (0, [], False), (0, [], False), (1, [], True)]


def test_secrets_by_owner(spark):
    rows = [(1, "é password = 'hunter22' end", "a"), (2, "password=hunter22", "b"), (3, "api_key: zzzzzz9", None),
            (4, "token=abc AKIA" + "A1" * 8, "a"), (5, None, "a")]
    found = {r["doc_id"]: r["spans"] for r in secrets.owned_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).collect()}
    assert [(s["kind"], s["start"], s["end"], s["live"]) for s in found[1]] == [("assign", 2, 22, False)]
    assert [s["live"] for s in found[3]] == [True] and [s["kind"] for s in found[4]] == ["access"] and found[5] == []


def test_secrets_in_copies_of_one_document(spark):
    # The token is made up for this test.
    text = "use Zx81Qw90Er72Ty63Ui54Op45As"
    rows = spark.range(30).selectExpr("id AS doc_id", f"'{text}' AS text", "'a' AS source")
    found = secrets.owned_secrets(rows, ["doc_id"]).collect()
    assert len(found) == 30 and all([(s["kind"], s["live"]) for s in r["spans"]] == [("bare", True)] for r in found)


def test_personal_data():
    text = "mail a.b@c.example or 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111, +1 (212) 555-0100"
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.patterned(text)] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    chances = personal_data.span_classifier([("national_phone", 7, 50), ("national_phone", 0, 400), ("identity_number", 3, 20)])
    assert chances["national_phone", 7] > 0.5 > chances["national_phone", 0]
    assert personal_data.span_classifier([]) == {}


def test_main_text():
    page = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>"
            "<div class='ad'>Buy now for less money today</div><article><h1>A &amp; B</h1><p>First <b>words<br>here.<p>Yes."
            "<div class=comments><p>I think that this is a very long comment about it all</div></article><footer>&copy; me")
    assert main_text.main_text(page) == "A & B\nFirst words here.\nYes."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_main_text_under_wrappers():
    text = "This article has enough words to be kept as content."
    for wrapper in ("div class='overflow-hidden'", "div style='overflow:hidden'", "div aria-hidden=false", "div class=has-sidebar",
                    "body class='comments-open'"):
        assert main_text.main_text(f"<{wrapper}><article><p>{text}</p></article>") == text
    for wrapper in ("div hidden", "div style='color:red; display: none'", "div aria-hidden='true'"):
        assert main_text.main_text(f"<{wrapper}><article><p>{text}</p></article>") == ""
    related = "<div class=related><article><p>Another story that you may like</article></div>"
    assert main_text.main_text(f"<div class=has-sidebar><article><p>{text}</article>{related}</div>") == text


def test_main_text_joins_siblings():
    long = " ".join(["A paragraph of the page with quite a number of words in it, all of them content."] * 3)
    page = f"<nav><a href=x>Home</a></nav><div><h2>How we did it</h2><p>{long}</p><p>Indeed.</p><p>{long}</p></div>"
    assert main_text.main_text(page) == f"How we did it\n{long}\nIndeed.\n{long}"


def test_toxicity(spark):
    machine = toxicity.Lexicon().automaton()
    hits = lambda text: toxicity.figures(text, machine)[0] > 0
    assert hits("You 1D10T!") and hits("what a сlown") and not hits("put it in the trash can") and not hits("")
    rows = [(i, " ".join(words(i, 30)) + (" zorgle" if i % 2 else ""), i % 2) for i in range(60)]
    given = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(given.drop("toxic"), given.drop("text"), "doc_id")
    assert any("zorgle".startswith(t) for t in lexicon.terms)


def test_toxicity_tells_repeated_words_from_passing_ones(spark):
    rows = [(i, " ".join(words(i, 30) + ["zorgle"] * (5 if i % 2 else 1)), i % 2) for i in range(60)]
    given = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(given.drop("toxic"), given.drop("text"), "doc_id")
    scores = {r["doc_id"]: r["score"] for r in toxicity.scored(given, lexicon, ["doc_id"]).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(60))


def test_exclamation_marks_end_words():
    machine = toxicity.Lexicon().automaton()
    hits = lambda text: toxicity.figures(text, machine)[0] > 0
    assert not hits("Mind the trash can! A clown fish!") and hits("an !d!ot!") and hits("Idiot!!")


def test_packing_round_trip(spark):
    texts = [" ".join(words(i, 37 * i)) for i in range(60)] + [None, "", "ü 中"]
    rows = packing.packed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY,
                          size=256).collect()
    ids = {i: np.append(tokenizer(VOCABULARY).ids(t or ""), 0).astype("<u4") for i, t in enumerate(texts)}
    room = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == room.get(r["sequence_id"], 0)
        room[r["sequence_id"]] = r["offset"] + r["length"]
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert packing.piece_sums(piece, 256) == [r["ids_crc32"]] and r["doc_tokens"] == len(ids[r["doc_id"]])
    assert max(room.values()) <= 256 and sum(room.values()) == sum(map(len, ids.values()))


def test_cutting_plan_meets_demand():
    demand = {size: size * 7 % 23 for size in range(1, 65)}
    plan = cutting_stock.cutting_plan(demand, 64)
    assert all(sum(s * n for s, n in pattern.items()) <= 64 for pattern, _ in plan)
    assert {s: sum(p.get(s, 0) * t for p, t in plan) for s in demand} == demand
    assert sum(t for _, t in plan) <= 1.05 * sum(s * n for s, n in demand.items()) / 64 + 1


def test_quality_counts(documents):
    for r in fertility.judged(documents, VOCABULARY, ["text", "lang"]).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(found), sum(map(len, found)), len(repeated))
        assert r["base_failed"] == (len(found) < 10 or 5 * len(repeated) > len(found)) == (not r["kept"])


def prose(seed):
    known = ("the committee met again on Tuesday and agreed to publish its report before end of month while other members "
             "asked for more time because several towns had not yet sent any figures about water roads schools or new houses").split()
    return " ".join(random.Random(seed).choices(known, k=60))


# A text made up of characters that the tokeniser cuts into parts.
ODD_TEXT = " ".join(chr(0x13000 + i) + chr(0x12000 + i) for i in range(40))


def test_quality_bands_with_many_copies(spark):
    rows = [(i, prose(max(0, i - 199)), "en") for i in range(230)] + [(230, ODD_TEXT, "en")]
    found = fertility.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), VOCABULARY, ["doc_id", "lang"])
    assert [r["doc_id"] for r in found.where("NOT kept AND NOT base_failed").collect()] == [230]


def test_quality_judges_rare_languages(spark):
    rows = [(i, prose(i), "en") for i in range(30)] + [(30, ODD_TEXT, "xx"), (31, prose(31), "yy")]
    found = fertility.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), VOCABULARY, ["doc_id", "lang"])
    assert [r["doc_id"] for r in found.where("NOT kept AND NOT base_failed").collect()] == [30]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (repeated_passages.cut_texts(empty), near_duplicates.document_classes(empty),
                   line_dedup.without_repeated_lines(empty), decontamination.judged(empty, items, ["doc_id"]),
                   secrets.owned_secrets(empty, ["doc_id"]), personal_data.personal_spans(empty, ["doc_id"]),
                   packing.packed(empty, VOCABULARY), fertility.judged(empty, VOCABULARY, ["doc_id", "lang"]),
                   toxicity.scored(empty, toxicity.Lexicon(), ["doc_id"]), main_text.extracted(empty, ["doc_id"], "text")):
        assert result.count() == 0
