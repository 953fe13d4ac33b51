"""Tests for lexicon matching and learning. All insults and obfuscations are synthetic test data."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchcast.llm.lexicon import Lexicon, extract_normalized_words
from matchcast.llm.toxicity import THRESHOLD, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    create_documents_df,
    document,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, select_columns, collect_dicts

LEXICON = Lexicon(
    {"idiot": 1.0, "idiot*": 0.5, "trash": 0.75, "scum": 1.0, "shut up": 0.25}
)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("You IDIOT!", 1.0),
        ("1d10t", 1.0),
        ("id!ot $cum tr@sh", 2.75),
        ("idiot$$$ !scum", 2.0),
        ("іdіοt", 1.0),
        ("ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭", 2.0),
        ("id​iot", 1.0),
        ("idiotic idiots", 1.0),
        ("shut,\n up", 0.25),
        ("scumble hibiscum", 0.0),
        ("an idiot-proof trash can", 0.0),
        ("trash trash can", 0.75),
        ("", 0.0),
    ],
)
def test_normalizes_obfuscated_terms_and_skips_exceptions(text, weight):
    assert LEXICON.find(text).weight == weight


@pytest.mark.parametrize(
    "disguised",
    ["1oser", "f001", "9arbage", "gar6age", "dumba$$", "\u0336".join("idiot.")],
)
def test_normalizes_ambiguous_digits_repeated_symbols_and_strikethrough(disguised):
    lexicon = Lexicon(
        dict.fromkeys(["loser", "fool", "garbage", "dumbass", "idiot"], 1.0)
    )
    assert lexicon.find(f"what a {disguised}").n_hits == 1


@given(st.lists(st.sampled_from(["ab", "abc", "abcd", "b", "c"]), max_size=12))
def test_automaton_matches_naive_search(words):
    lexicon = Lexicon(
        {"ab": 1.0, "ab*": 2.0, "abc": 4.0, "b c": 8.0}, exceptions=["c abc"]
    )

    def get_weight(pos):
        if words[pos] == "abc" and words[:pos][-1:] == ["c"]:
            return 0
        return {"ab": 1, "abc": 4, "abcd": 2}.get(
            words[pos], 8 * (words[pos : pos + 2] == ["b", "c"])
        )

    assert lexicon.find(" ".join(words)).weight == sum(
        map(get_weight, range(len(words)))
    )


def test_same_hits_score_lower_in_longer_text():
    short_hits, long_hits = (
        LEXICON.find(f"{generate_text(0, n)} idiot scum") for n in (30, 3000)
    )
    assert LEXICON.probability(long_hits) < THRESHOLD < LEXICON.probability(short_hits)


def test_scores_edge_cases_and_drops_only_toxic_rows(spark):
    clean = make_edge_case_documents()
    toxic = [
        document(1, "idiot scum"),
        document(None, generate_text(1, 50_000) + " 1d10t" * 900),
    ]
    docs_df = create_documents_df(spark, clean + toxic)
    scores = collect_dicts(score_toxicity(docs_df, LEXICON))
    assert_rows_equal(
        select_columns([row for row in scores if row["score"] == 0], "doc_id"),
        select_columns(clean, "doc_id"),
    )
    assert sorted(row["n_hits"] for row in scores if THRESHOLD < row["score"] <= 1) == [
        2,
        900,
    ]
    assert_rows_equal(drop_toxic(docs_df, LEXICON), add_conflicting_columns(clean))


def test_learns_stems_and_exceptions_and_ignores_duplicates(spark):
    def make_text(seed, *words):
        return " ".join(
            f"{generate_text(f'{seed} {word}', 20)} {word}" for word in words
        )

    clean = [
        document(n, make_text(n, "blorgan", "fine")) for n in range(200)
    ] + make_edge_case_documents()
    toxic = [
        document(200 + n, make_text(n, "snerk", f"blorg{'aeiou'[n % 5]}x"))
        for n in range(25)
    ]
    toxic += [
        document(300 + n, make_text("copy", "bystander", "snerk", "blorgux"))
        for n in range(40)
    ]
    labels = [(row["doc_id"], int(row in toxic)) for row in clean + toxic] + [
        (0, None),
        (200, 0),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = learn_lexicon(
        create_documents_df(spark, clean + toxic), labels_df, known_terms={"idiot": 1.0}
    )
    words = ("snerk", "blorgyx", "idiot", "blorgan", "bystander", "fine")
    assert [round(lexicon.find(word).weight) for word in words] == [1, 1, 1, 0, 0, 0]
    assert lexicon.probability(lexicon.find(make_text("new", "5n3rk", "blorgyx"))) > 0.8


def test_learns_all_term_weights_from_context_counts(spark):
    terms = ["".join(letters) for letters in product("abcdefghjkmnp", repeat=4)][
        :21_000
    ]
    permutations = (random.Random(n).sample(terms, len(terms)) for n in range(8))
    texts = [(" ".join(permutation), 1) for permutation in permutations] + [
        (" ".join(terms[:9]), 0)
    ]
    texts += [
        (generate_text(n, 200_000).translate(str.maketrans("aeiou", "qrxyz")), 0)
        for n in range(5)
    ]
    labels = [(n, toxic) for n, (_, toxic) in enumerate(texts)]
    docs_df = create_documents_df(
        spark, [document(n, text) for n, (text, _) in enumerate(texts)]
    )
    learned_weights = learn_lexicon(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    ).weights

    contexts = set()
    for text, toxic in texts:
        words = [".", *extract_normalized_words(text), "."]
        contexts |= {(toxic, *trigram) for trigram in zip(words[1:], words, words[2:])}
    counts = Counter(ctx[:2] for ctx in contexts)
    totals = Counter(ctx[0] for ctx in contexts)
    p_given_harmless = totals[1] / totals.total()
    p_given_toxic = 100 * totals[1] / (100 * totals[1] + totals[0])
    expected = {}
    for term in terms:
        toxic_likelihood_ratio = (p_given_toxic / p_given_harmless) ** counts[1, term]
        odds = (
            toxic_likelihood_ratio
            * ((1 - p_given_toxic) / (1 - p_given_harmless)) ** counts[0, term]
            / 10_000
        )
        expected[term] = odds / (1 + odds)
    assert learned_weights == pytest.approx(expected, abs=1e-4)


def test_empty_input_yields_no_terms_or_scores(spark, no_documents):
    lexicon = learn_lexicon(no_documents, spark.sql("SELECT 1L AS doc_id, 1 AS toxic"))
    assert lexicon.probability(lexicon.find("idiot")) == 0
    assert Lexicon({}, exceptions=()).find("idiot").n_hits == 0
    assert collect_dicts(score_toxicity(no_documents, lexicon)) == []
