"""Toxicity models: counts against a plain version, and held-out accuracy on made-up words."""

import random
from collections import Counter

from kforge.llm.labels import fold
from kforge.llm.toxicity import (
    Evidence,
    class_counts,
    corpus_counts,
    likelihood_ratios,
    score_toxicity,
    steps,
    with_shared_counts,
)


def test_counts_equal_a_plain_count(spark):
    texts = [("Abcde abcdx, ab", 0), ("abcde abcde ab", 1), (None, 1), ("", 0), ("x" * 5000, 0)]
    training = spark.createDataFrame([(t, label, 1) for t, label in texts], "text string, label int, word int")
    counted = class_counts(training)
    rows = {r.expression: r for r in with_shared_counts(counted, corpus_counts(training)).collect()}
    plain: dict[int, Counter] = {0: Counter(), 1: Counter()}
    shared: Counter = Counter()
    for text, label in texts:
        words = (text or "").lower().replace(",", "").split()
        plain[label].update({s for w in words for s in steps(w)} | {f"{b} {a} " for a, b in zip(words, words[1:])})
        for word in set(words):
            shared.update(steps(word))
    assert set(rows) == set(plain[0] | plain[1])
    for expression, row in rows.items():
        expected = plain[0][expression], plain[1][expression], shared[expression]
        assert (row.ordinary, row.toxic, row.shared) == expected


def test_rare_words_are_judged_by_their_beginning_and_chance_differences_are_no_evidence():
    rows = [("grob", 0, 60, 70), ("grobian ", 0, 1, 1), ("haus ", 30, 36, 60), ("selten ", 0, 3, 3)]
    evidence = Evidence(likelihood_ratios(rows))
    assert evidence["grobheit"] == evidence["grobian"] > 0
    assert evidence["haus"] == evidence["selten"] == evidence["new"] == 0
    assert evidence.per_word(None) == evidence.per_word("...") == 0


def test_a_pair_of_harmless_words_can_be_toxic():
    rows = [("get ", 50, 50, 90), ("lost ", 50, 50, 90), ("lost get ", 0, 50, 0)]
    evidence = Evidence(likelihood_ratios(rows))
    assert evidence.per_word("get lost") > 0
    assert evidence.per_word("lost get") == 0


def test_held_out_toxic_texts_are_found_in_a_small_language_too(spark):
    """The words are made up: toxic texts of one language hold fixed words, those of the other ever new endings."""
    rng = random.Random(5)
    rows = []
    for i in range(900):
        small, toxic = i % 5 == 0, rng.random() < 0.3
        start = "q" if small else "w"
        words = [f"{start}{rng.randrange(400)}" for _ in range(80)]
        if toxic:
            words[::12] = [f"zumpel{rng.randrange(10**6)}" if small else rng.choice(["vrak", "drek"]) for _ in words[::12]]
        rows.append((i, " ".join(words), int(toxic), small))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, small boolean")
    scored = score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = scored.join(table, "doc_id").where(fold("doc_id", 3) == 1).collect()
    assert all(r.held_out for r in found)
    for small in (False, True):
        caught = [r.predicted for r in found if r.toxic and r.small == small]
        assert sum(caught) >= 0.9 * len(caught) > 0
    clean = [r.predicted for r in found if not r.toxic]
    assert sum(clean) <= 0.02 * len(clean)
