"""Toxicity scoring tests. All insults are synthetic test data."""

from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_ordered_values, documents, prose
from weirhouse.llm.arrays import to_code_points
from weirhouse.llm.fuzzy_lexicon import FuzzyLexicon, edits_allowed
from weirhouse.llm.queries import toxicity
from weirhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from weirhouse.sources.tables import read_table


@cache
def distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = distance(left[1:], right[1:]) - (left[0] == right[0])
    costs = [distance(left[1:], right), distance(left, right[1:]), substitution_cost]
    if len(left) > 1 and left[:2] == right[1::-1]:
        costs.append(distance(left[2:], right[2:]))
    return 1 + min(costs)


def distance_to_term(word: str, term: str) -> int:
    if not term.endswith("-"):
        return distance(word, term)
    return min(distance(word, term[:-1] + word[start:]) for start in range(len(word)))


@settings(deadline=None)
@given(
    st.lists(st.from_regex("[abé]{1,11}-?", fullmatch=True), max_size=5, unique=True),
    st.randoms(),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, rng):
    words = ["x"]
    for term in terms * 6:
        word = term.replace("-", rng.choice(["", "a", "xbx"]))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word))
            replacement = rng.choice(["", "a", "xb", word[pos : pos + 2][::-1]])
            word = word[:pos] + replacement + word[pos + rng.randrange(3) :] or "a"
        words.append(word)
    code_points, offsets = to_code_points(pa.array(words))
    for word, *actual in zip(
        words, *FuzzyLexicon(terms).match(code_points, offsets[:-1], offsets[1:])
    ):
        distances = [distance_to_term(word, term) for term in terms]
        candidates = [
            [edits, n]
            for n, edits in enumerate(distances)
            if edits <= edits_allowed(terms[n])
        ]
        assert actual == min(candidates, default=[-1, -1])


def test_flags_misspelled_insults_but_not_quotations(spark):
    abusive = [
        "You idiot!!",
        "what a stuipd plan",
        "such a L0SER",
        "id!ot",
        "total mor0nn",
        '"Fine", you moron, "bye"',
    ]
    harmless = [
        'The note read "you idiot" in red.',
        "They called Sam an idiot",
        "That is not stupid",
        "10537",
        None,
    ]
    result = score_toxicity(
        documents(spark, abusive + harmless), ToxicityModel.believing()
    )
    assert [score >= 0.3 for score in collect_ordered_values(result, "score")] == [
        True
    ] * 6 + [False] * 5
    expected_mention = {
        "start": 7,
        "word": "stuipd",
        "term": "stupid",
        "edits": 1,
        "contexts": [],
    }
    assert collect_ordered_values(result, "mentions")[1] == [expected_mention]


def test_fit_learns_terms_suppresses_false_matches_and_ignores_duplicates(spark):
    toxic = [prose(n).replace(" ", " grobnitz ", 1) for n in range(20)]
    toxic += [f"{prose(1)} grobnitz on a bicycle ride"] * 20
    clean = [f"{prose(n)} Come closer." for n in range(100, 300)]
    train_df = documents(spark, toxic + clean)
    model = fit_toxicity(
        train_df, train_df.selectExpr("doc_id", "int(doc_id < 40) AS toxic")
    )
    assert "grobnitz" in model.lexicon.terms and "bicycle" not in model.lexicon.terms
    test_texts = [
        f"{prose(500, 20_000)} Grobnitz",
        "grobnizt",
        "loser",
        "closer",
        " ".join(map(prose, range(20))),
    ]
    scores = collect_ordered_values(
        score_toxicity(documents(spark, test_texts), model), "score"
    )
    assert [score >= 0.3 for score in scores] == [True, True, True, False, False]


def test_fit_learns_stem_from_rare_inflections_and_discounts_chance_matches_in_long_texts(
    spark,
):
    suffixes = ["".join(letters) for letters in product("bcdefghjklmn", "aeiouy")]
    toxic = [
        prose(n).replace(" ", f" grobn{suffixes[n]} grobn{suffixes[-n - 1]} ", 1)
        for n in range(30)
    ]
    clean = [prose(n) for n in range(100, 300)] + [
        f"{prose(n + 300, 900)} grobn{suffixes[n]}" for n in range(60)
    ]
    train_df = documents(spark, toxic + clean)
    model = fit_toxicity(
        train_df, train_df.selectExpr("doc_id", "int(doc_id < 30) AS toxic")
    )
    assert [term for term in model.lexicon.terms if term.startswith("gro")] == [
        "grobn-"
    ]
    test_texts = [
        "Grobnüx and grobnzz",
        f"{prose(900, 900)} idiot",
        f"{prose(900, 900)} grobnüx",
    ]
    scores = collect_ordered_values(
        score_toxicity(documents(spark, test_texts), model), "score"
    )
    assert [score >= 0.3 for score in scores] == [True, True, False]


def test_isolated_context_is_independent_of_adjacent_texts_in_batch():
    filler = prose(1, 200)
    texts = [
        f"{filler} idiot",
        "idiot",
        f"idiot {filler}",
        f"{filler} idiot moron",
        f"moron idiot {filler} loser",
    ]
    mentions_per_text = ToxicityModel.believing().predict(pa.array(texts))[1]
    isolated = [
        ["isolated" in mention.contexts for mention in mentions]
        for mentions in mentions_per_text
    ]
    assert isolated == [[True], [False], [True], [False, False], [False, False, True]]


def test_held_out_accuracy(spark, data_dirs):
    labels_df = read_table(spark, data_dirs["large"], "labels")
    rows = (
        toxicity(spark, data_dirs["large"])
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic == 1]) > 0.93
    assert np.mean([row.predicted for row in rows if row.toxic == 0]) < 0.01
