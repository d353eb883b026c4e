"""Quality rules, licence scans and secret scans against plain re-computation."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pytest

from glasswing.llm import licenses, quality, secrets
from tests.llm.tables import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words, seen, repeated, places = WORD.findall(text), set(), 0, set()
    for line in text.split("\n"):
        repeated += line in seen and bool(WORD.search(line))
        seen.add(line)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(grams)
    for i, gram in enumerate(grams):
        if counts[gram] > 1:
            places.update(range(i, i + 5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(places)


def test_quality_measures_equal_a_plain_count(spark):
    phrase = " ".join(prose(3, 9))
    texts = [*odd_texts(), f"{phrase} x {phrase}\nsame line\nsame line\n\n\n", "a a a a a a a", "# * | <b>é</b> & 100%"]
    rows = quality.assess(documents(spark, texts)).collect()
    plain = Counter(measures(t[1] if isinstance(t, tuple) else t) for t in texts)
    assert Counter((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows) == plain


def test_quality_keeps_prose_and_rejects_junk(spark):
    prose_lines = "\n".join(" ".join(prose(i, 15)).capitalize() + "." for i in range(6))
    junk = [" | ".join(prose(4, 40)), " ".join(w + "&&&" for w in prose(5, 40)), " ".join(w for w in prose(6, 20) for _ in range(4))]
    docs = documents(spark, [prose_lines, prose_lines + "\nAll rights reserved.\nHome | About | News | Contact | Help", *junk])
    assert [r.kept for r in quality.assess(docs).orderBy("doc_id").collect()] == [True, True, False, False, False]
    kept = quality.keep_clean(docs)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.orderBy("doc_id").collect()] == [prose_lines, prose_lines]


@pytest.mark.parametrize("line,rule", [
    ("Il a dit « oui » puis « non » et enfin « peut-être » à sa sœur", None),
    ("Er sagte »ja«, dann »nein« und schließlich »vielleicht« zu ihr.", None),
    ("约翰·史密斯、玛丽·琼斯和彼得·布朗昨天在北京见面", None),
    ("The court held that the terms of service did not bind the minor", None),
    ("So a + b = c and c + d = e hold for all of them", None),
    ("Startseite » Produkte » Werkzeug » Hammer", "navigation"),
    ("Home | About | News | Contact | Help", "navigation"),
    ("Terms of Service and Privacy Policy", "boilerplate"),
    ("This website uses cookies.", "boilerplate"),
    ("#### $$$$ @@@@ <<<< a b", "punctuation"),
])
def test_lines_of_prose_stay_and_site_furniture_goes(line, rule):
    assert quality.failed_rule(line.encode()) == rule


@pytest.mark.parametrize("n", [100, 2_000, 50_000])
def test_repetition_means_the_same_at_every_length(n):
    rng, words = random.Random(5), list(dict.fromkeys(prose(8, 6_000)))
    varied = " ".join(rng.choices(words, [1 / (i + 3) for i in range(len(words))], k=n)).encode()
    assert quality.failed_rule(varied) is None
    assert quality.judge(varied, quality.MAX_LOST)[6:8] == (True, 0.0)
    assert quality.failed_rule(" ".join(rng.choices(words[:12], k=n)).encode()) == "repetition"
    passage = words[:150]
    assert n < 2_000 or quality.failed_rule(" ".join(passage * (n // 150)).encode()) == "repetition"


@pytest.mark.parametrize("text,labels", [
    ("Released under the MIT License.", "mit"),
    ("Licensed under the Apache License, Version 2.0", "apache"),
    ("GNU Lesser General Public License v3", "gpl,lgpl"),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
    ("Redistributions in binary form must reproduce the above copyright notice", "bsd"),
    ("This file is placed in the public\ndomain", "public-domain"),
    ("Creative\nCommons Attribution", "cc-by"),
    ("NASA Open Source Agreement", "nasa"),
    ("Please send it cc by Friday", ""),
    ("Photos are licensed under CC BY", "cc-by"),
    ("Photos are licensed under CC BY-NC", "cc-by-nc"),
    ("CC-BY-4.0", "cc-by"),
    ("We permit mittens and a licence to knit", ""),
])
def test_licence_labels(text, labels):
    assert licenses.scan_text(text.encode())[5] == labels


def test_suppression_equals_a_plain_comparison():
    """Of all matches, those stay that lie in no surer one, and in no longer or earlier one of the same priority."""
    rng = random.Random(11)
    signatures = [line.split(" | ") for line in (licenses.TITLES.strip() + "\n" + licenses.SENTENCES.strip()).splitlines()]
    for _ in range(40):
        parts = [rng.choice(["licensed under the ", "spdx license identifier ", "gnu ", ""]) + example(rng.choice(signatures)[-1], rng) for _ in range(12)]
        text = f" {' '.join(' '.join(parts).split())} ".encode()
        found = [(-rule.priority, m.start() - m.end(), m.start(), m.end(), rule) for rule in licenses.rules() for m in rule.pattern.finditer(text)]
        kept = []
        for _, _, start, end, rule in sorted(found, key=lambda x: x[:4]):
            if not any(a <= start and end <= b for _, a, b, _ in kept):
                kept.append((rule.label, start, end, rule.weight))
        assert sorted(licenses.detect(text)) == sorted(kept)


def test_licence_places_count_words(spark):
    rows = licenses.scan(documents(spark, [*odd_texts(), "An MIT-License, or: general\npublic LICENSE; mit license"])).collect()
    last = next(r for r in rows if r.n_base)
    assert (last.n_words, last.n_base, last.first_word, last.last_word, last.base_labels) == (9, 3, 1, 7, "gpl,mit")
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 12


def example(signature, rng):
    """A text that a signature matches."""
    while group := re.search(r"\(\?:([^()]*)\)(\??)", signature):
        part = "" if group[2] and rng.random() < 0.5 else rng.choice(group[1].split("|"))
        signature = signature[: group.start()] + part + signature[group.end() :]
    text = re.sub(r"\.\{\d,\d+\}", "x", rng.choice(signature.split("|"))).replace(r"\w+", "oo")
    text = re.sub(r"\[(\w)[^]]*\]", r"\1", text)
    return re.sub(r"(.)\?", lambda m: rng.choice(["", m[1]]), text)


def test_each_rule_has_its_keyword():
    assert len(licenses.rules()) > 300 and all(all(rule.keywords) for rule in licenses.rules())
    rng = random.Random(3)
    for line in (licenses.TITLES.strip() + "\n" + licenses.SENTENCES.strip()).splitlines():
        for _ in range(8):
            text = f" {example(line.split(' | ')[-1], rng)} ".encode()
            matching = [rule for rule in licenses.rules() if rule.pattern.search(text)]
            assert matching and licenses.scan_text(text)[5], text
            assert all(any(all(k in text for k in side) for side in rule.keywords) for rule in matching), text


def test_secret_spans_and_redaction(spark):
    # Made-up credentials.
    key, code = "AKIA" + "Q7Z3X9K2M5W8R1T4", "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    random_token = "".join(random.Random(7).choices(string.ascii_letters + string.digits, k=32))
    texts = [*odd_texts(), f'é🙂 Password: "hunter22" and {key}', f"token = {code}", f"see {random_token} here", "api_key=ab1", "some/ordinary/path/to/file1/file1/file1"]
    docs = documents(spark, texts)
    found = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in secrets.scan(docs).where("doc_id between 11 and 15").collect()}
    assert found[11] == [("assign", 3, 22), ("access", 28, 48)]
    assert found[12] == [("assign", 0, 40), ("hex", 8, 40)]
    assert found[13] == [("random", 4, 36)]
    assert found[14] == found[15] == []
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    texts_out = {r.doc_id: r.text for r in clean.collect()}
    assert texts_out[11] == 'é🙂 [SECRET]" and [SECRET]' and texts_out[13] == "see [SECRET] here" and texts_out[14] == "api_key=ab1"


def test_random_values_of_any_setting_are_secrets(spark):
    # Made-up credentials.
    value = "".join(random.Random(7).choices(string.ascii_letters + string.digits + "+/", k=40))
    names = ["aws_secret_access_key=", "private_key=", "https://example.org/file?sig=", "storage_account_key=", 'AccountKey="']
    path = "set mode=some/ordinary/path/to/file1/file1/file1 here"
    clean = secrets.redact(documents(spark, [*(f"set {name}{value} here" for name in names), path])).orderBy("doc_id").collect()
    assert [r.text for r in clean] == [*(f"set {name}[SECRET] here" for name in names), path]
