"""Texts that once stopped an operator, lost words or took very long.  All of them are made up."""

import random
import re
import time

import pytest
import tokenizers

from pricewise.llm import decontamination, main_text, near_duplicates, personal_data
from pricewise.llm.tokens import tokenizer, vocabulary_path

LONG = {"spaces": " " * 10 ** 6, "digits": "7" * 10 ** 6, "letters": "a" * 10 ** 6 + "@", "zeros": "0" * 5000 + ".0.0.1",
        "tags": "<p <b " * 10 ** 5, "contacts": "a@b.cc +1 555 010 9999 (555) 010-9999 " * 20000}


@pytest.mark.parametrize("name", LONG)
def test_long_runs_take_a_few_seconds_at_most(name):
    began = time.time()
    known = personal_data.patterned(LONG[name])
    personal_data.candidates(LONG[name], known)
    main_text.blocks(LONG[name])
    assert time.time() - began < 10


def test_ids_are_those_of_the_vocabulary_file():
    ours = tokenizer(vocabulary_path("byte_bpe_50k.tiktoken"))
    theirs = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for text in ["", "It's 10 o'clock…\n\n  so", "a<|endoftext|>b", LONG["spaces"], " \n" * 60000 + "x", "ÄÖ 你好 🙂"]:
        assert ours.ids(text).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_patterns_match_the_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    draw = random.Random(6)
    for _ in range(4000):
        text = "".join(draw.choice("ab_%.@.1072 -") for _ in range(40))
        expected = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        expected += [(m.start(), 1, m.end()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.patterned(text) if s[1] < 2] == sorted(expected)


def test_looser_spans_stay_outside_known_ones():
    text = "call +1 (555) 010-9999 or (555) 010-8888"
    known = personal_data.patterned(text)
    assert [text[a:b] for a, b, *_ in personal_data.candidates(text, known)] == ["(555) 010-8888"]


def test_markup_that_looks_unclosed_keeps_the_article():
    words = "This article has enough words to be kept as content."
    for inner in ("<svg class='i'/><p>{}</p>", "<svg viewBox=\"0 0 1 1\"><path d='M/1'/></svg><p>{}</p>", "<p title=it's>{}</p>",
                  "<p title='a > b'>{}</p>"):
        assert main_text.main_text(f"<article>{inner.format(words)}<p>{words}</p></article>") == f"{words}\n{words}"


def test_short_texts_are_copies_only_in_the_same_order(spark):
    rows = [(1, "dog bites man"), (2, "man bites dog"), (3, "dog  bites man"), (4, "bites")]
    found = near_duplicates.document_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {1: 1, 2: 2, 3: 1, 4: 4}


def test_items_without_an_id_still_count_as_hits(spark):
    documents = spark.createDataFrame([(1, "so the quick fox ran")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "The quick fox"), (7, "ran")], "item_id long, text string")
    row = decontamination.judged(documents, items, ["doc_id"]).first()
    assert (row["n_hit"], row["items"]) == (4, ["7"])
